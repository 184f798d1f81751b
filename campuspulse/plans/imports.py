"""Loading campaigns that were moved here from another server."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.plans.output import path_exists, publish, write_table
from campuspulse.plans.recovery import read_dump_folders, shift_block
from campuspulse.session import checkpoint_root
from campuspulse.sources.schemas import SCHEMAS

MOVED_TABLES = ("app_user", "campaign", "survey_response", "prompt_response", "url_based_resource")
# Columns of the added rows that take a value of this server, by table.
RENUMBERED = {
    "campaign": {"id": "new_id"},
    "survey_response": {"id": "new_id", "campaign_id": "parent_id", "user_id": "account"},
    "prompt_response": {"id": "new_id", "survey_response_id": "parent_id"},
    "url_based_resource": {"id": "new_id", "user_id": "account"},
}


def _lowest_ids(rows: DataFrame, name: str, alias: str) -> DataFrame:
    return rows.groupBy(name).agg(F.min("id").alias(alias))


def match_accounts(dumped: DataFrame, target: DataFrame) -> DataFrame:
    """(user_id, account): each dumped account with the target's account of the same username, of several the lowest id."""
    return dumped.select(F.col("id").alias("user_id"), "username").join(
        _lowest_ids(target, "username", "account"), "username"
    ).select("user_id", "account")


def place_campaigns(dumped: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The campaigns to add, one per URN that the target lacks, with ``new_id``; and (campaign_id, parent_id): each dumped
    campaign with the id under which the target has it afterwards."""
    here = _lowest_ids(target, "urn", "parent_id")
    lacking = _lowest_ids(dumped, "urn", "id").join(here, "urn", "left_anti").select("id")
    added = shift_block(dumped.join(lacking, "id", "left_semi"), target).checkpoint()
    places = here.unionByName(added.select("urn", F.col("new_id").alias("parent_id")))
    return added, dumped.select(F.col("id").alias("campaign_id"), "urn").join(places, "urn").select("campaign_id", "parent_id")


def campaign_import(spark: SparkSession, target: dict[str, DataFrame], dump_folder: str, out: str) -> DataFrame:
    """Add the campaigns dumped under ``dump_folder`` to the tables of ``target``, with all that belongs to them.

    The dump holds each row once. People are matched by username and campaigns by URN, both exactly. Responses come with
    their campaign if this server has their account; answers come with their response, and resources with the photo answer
    that names them. Every added row gets an id above those in use, and all links follow.

    Writes new versions ``<out>/<table>.parquet``, the added rows ``<out>/added`` and, for someone to look into, the
    responses of people unknown here with their answers as ``<out>/without_account/<table>``. All appear together or not
    at all, so that a stopped run can be repeated and a repeated one adds nothing twice.
    Returns the added rows (table_name, old_id, new_id, parent_id, user_id).
    """
    if not path_exists(spark, out):
        publish(spark, out, lambda folder: _import(spark, target, dump_folder, folder))
    return spark.read.parquet(f"{out}/added")


def _import(spark: SparkSession, target: dict[str, DataFrame], dump_folder: str, folder: str) -> None:
    checkpoint_root(spark)
    # Parse the dump once.
    dumped = {name: rows.checkpoint() for name, rows in read_dump_folders(spark, dump_folder, MOVED_TABLES).items()}
    accounts = match_accounts(dumped["app_user"], target["app_user"]).checkpoint()
    campaigns, places = place_campaigns(dumped["campaign"], target["campaign"])

    moved = dumped["survey_response"].join(places, "campaign_id").join(accounts, "user_id", "left")
    known, unknown = moved.filter("account IS NOT NULL"), moved.filter("account IS NULL")
    responses = shift_block(known, target["survey_response"]).checkpoint()
    parents = responses.select(F.col("id").alias("survey_response_id"), F.col("new_id").alias("parent_id"))
    answers = shift_block(dumped["prompt_response"].join(parents, "survey_response_id"), target["prompt_response"]).checkpoint()
    photos = answers.filter("prompt_type = 'photo'").select(F.col("response").alias("uuid"))
    resources = dumped["url_based_resource"].join(photos, "uuid", "left_semi").join(accounts, "user_id")
    resources = shift_block(resources, target["url_based_resource"]).checkpoint()

    added = {
        "campaign": campaigns, "survey_response": responses, "prompt_response": answers, "url_based_resource": resources
    }
    for name, rows in added.items():
        renumbered = [F.col(RENUMBERED[name].get(c, c)).alias(c) for c in SCHEMAS[name].names]
        write_table(target[name].unionByName(rows.select(renumbered)), f"{folder}/{name}.parquet")
    write_table(reduce(DataFrame.unionByName, [_listed(name, rows) for name, rows in added.items()]), f"{folder}/added")
    apart = {
        "survey_response": unknown,
        "prompt_response": dumped["prompt_response"].join(
            unknown.select(F.col("id").alias("survey_response_id")), "survey_response_id", "left_semi"
        ),
    }
    for name, rows in apart.items():
        write_table(rows.select(SCHEMAS[name].names), f"{folder}/without_account/{name}")


def _listed(name: str, rows: DataFrame) -> DataFrame:
    value = lambda column: (F.col(column) if column in rows.columns else F.lit(None)).cast("long")
    return rows.select(
        F.lit(name).alias("table_name"), F.col("id").alias("old_id"), "new_id", value("parent_id").alias("parent_id"),
        value("account").alias("user_id"),
    )
