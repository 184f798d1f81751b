"""Erasing closed accounts: everything held about them goes from all tables, with a receipt per account."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.plans.output import path_exists, publish, write_table
from campuspulse.session import checkpoint_root, work_folder
from campuspulse.sources.tables import Tables

# Tables whose rows belong to the account in their user_id, with the column that tells an account's rows apart.
OWNED = {"class_member": "class_id", "survey_response": "id", "url_based_resource": "id", "observer_stream_data": "id"}


def closed_accounts(t: Tables) -> DataFrame:
    """(user_id) of disabled accounts and of accounts that only other tables still name."""
    accounts = t.app_user.select(F.col("id").alias("user_id"), "enabled")
    named = reduce(DataFrame.union, [t.table(name).select("user_id").distinct() for name in OWNED])
    gone = named.filter("user_id IS NOT NULL").join(accounts, "user_id", "left_anti")
    return gone.union(accounts.filter("NOT enabled").select("user_id")).distinct()


def closed_names(t: Tables) -> DataFrame:
    """(user_id, username) of disabled accounts, without the names that an open account also has."""
    open_names = t.app_user.filter("enabled IS NOT false").select("username")
    closed = t.app_user.filter("NOT enabled").select(F.col("id").alias("user_id"), "username")
    return closed.join(open_names, "username", "left_anti")


def _authorships(t: Tables, names: DataFrame) -> DataFrame:
    """(id, user_id, username) of the campaigns that name closed accounts as authors."""
    authors = t.campaign.select("id", F.explode("author_usernames").alias("username")).distinct()
    return authors.join(names, "username").select("id", "user_id", "username")


def _without_authors(campaigns: DataFrame, authorships: DataFrame) -> DataFrame:
    """The campaigns without the usernames of closed accounts; order and repeats of the other authors stay."""
    lost = authorships.groupBy("id").agg(F.collect_set("username").alias("_lost"))
    stays = lambda name: ~F.coalesce(F.array_contains("_lost", name), F.lit(False))
    authors = F.when(F.col("_lost").isNull(), F.col("author_usernames")).otherwise(F.filter("author_usernames", stays))
    return campaigns.join(lost, "id", "left").withColumn("author_usernames", authors).select(*campaigns.columns)


def account_erasure(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write new versions of all tables that hold personal rows, without those of closed accounts.

    An account is closed if it is disabled, or if rows name it but ``app_user`` does not. Its memberships, responses with
    their answers, resources with their images and passive points go, and so do requests made under its username with
    their parameters and headers. Campaigns stay but lose it as an author. A username that an open account shares says
    nothing about whose a request or campaign is, so those stay.

    The versions ``<out>/<table>.parquet`` and ``<out>/receipts`` appear together or not at all: a run that was stopped
    can be repeated, and one that has finished is kept. Returns the receipts (user_id, table_name, rows), copies of a row
    counted once. Erasing from the written tables again finds nothing. Only ids are kept while the job runs, no names.
    """
    folder = work_folder(spark, "account_erasure", out)
    if not path_exists(spark, folder):
        publish(spark, folder, lambda attempt: _erase(spark, Tables(spark, root), attempt))
    return spark.read.parquet(f"{folder}/receipts")


def _erase(spark: SparkSession, t: Tables, folder: str) -> None:
    checkpoint_root(spark)
    accounts = closed_accounts(t).withColumn("key", F.col("user_id")).checkpoint()

    def owned(name: str) -> DataFrame:
        rows = t.table(name).select("user_id", F.col("id").alias("key")).join(accounts.select("user_id"), "user_id")
        return rows.distinct().checkpoint()

    responses, resources = owned("survey_response"), owned("url_based_resource")
    names = closed_names(t)
    made_by = t.audit_parameter.filter("param_key = 'user'").select(F.col("audit_id").alias("key"), F.col("param_value").alias("username"))
    requests = made_by.join(names, "username").select("key", "user_id").distinct()
    requests = requests.join(t.audit.select(F.col("id").alias("key")), "key", "left_semi").checkpoint()

    # Per table: the column that leads to what is erased, the erased keys with their accounts, and the column to count.
    erased = {
        "app_user": ("id", accounts, "id"),
        **{name: ("user_id", accounts, counted) for name, counted in OWNED.items()},
        "prompt_response": ("survey_response_id", responses, "id"),
        "image_file": ("resource_id", resources, "resource_id"),
        "audit": ("id", requests, "id"),
        "audit_parameter": ("audit_id", requests, "id"),
        "audit_extra": ("audit_id", requests, "id"),
    }
    receipts = [_receipt("campaign", _authorships(t, names), "id")]
    for name, (column, keys, counted) in erased.items():
        rows = t.table(name)
        kept = rows.join(keys.select(F.col("key").alias(column)), column, "left_anti").select(*rows.columns)
        write_table(kept, f"{folder}/{name}.parquet")
        hit = rows.select(F.col(column).alias("key"), F.col(counted).alias("counted")).join(keys, "key")
        receipts.append(_receipt(name, hit, "counted"))
    write_table(_without_authors(t.campaign, _authorships(t, names)), f"{folder}/campaign.parquet")
    write_table(reduce(DataFrame.unionByName, receipts), f"{folder}/receipts")


def _receipt(name: str, rows: DataFrame, counted: str) -> DataFrame:
    counts = rows.groupBy("user_id").agg(F.count_distinct(counted).alias("rows"))
    return counts.select("user_id", F.lit(name).alias("table_name"), "rows")
