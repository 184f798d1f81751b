"""Validation jobs over the response family of tables, and dashboard estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.operators.aggregates import approx_distinct_users
from campuspulse.plans.output import write_table
from campuspulse.session import work_folder
from campuspulse.sources.schemas import SCHEMAS
from campuspulse.sources.tables import Tables, split_valid


def response_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The response table read with its declared schema, one row per id; rows missing a required column are
    written apart as rejects."""
    t = Tables(spark, root)
    valid, rejected = split_valid(t.survey_response, "survey_response")
    folder = work_folder(spark, "response_scan", out)
    rejected.write.mode("errorifexists").parquet(f"{folder}/rejected")
    return valid.dropDuplicates(["id"]).select(*SCHEMAS["survey_response"].names)


def integrity_offenders(t: Tables) -> DataFrame:
    """(check, id) for every offending row of each integrity check."""
    responses = t.survey_response.select("id", "campaign_id", "user_id")
    answers = t.prompt_response.select("id", "survey_response_id", "prompt_type", "response")
    resp_ids = responses.select(F.col("id").alias("survey_response_id")).distinct()

    def repeated(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(
            "id", F.explode(F.sequence(F.lit(2), F.col("n"))).alias("_copy")
        ).drop("_copy")

    distinct_resp = responses.dropDuplicates(["id"])
    distinct_ans = answers.dropDuplicates(["id"])
    photos = distinct_ans.filter((F.col("prompt_type") == "photo") & (F.col("response") != "SKIPPED"))
    uuids = t.url_based_resource.select(F.col("uuid").alias("response")).distinct()
    parts = [
        ("repeated_responses", repeated(responses)),
        ("repeated_answers", repeated(answers)),
        ("answers_without_response", distinct_ans.join(resp_ids, "survey_response_id", "left_anti").select("id")),
        (
            "responses_unknown_campaign",
            distinct_resp.join(t.campaign.select(F.col("id").alias("campaign_id")), "campaign_id", "left_anti").select("id"),
        ),
        (
            "responses_unknown_user",
            distinct_resp.join(t.app_user.select(F.col("id").alias("user_id")), "user_id", "left_anti").select("id"),
        ),
        ("photos_without_resource", photos.join(uuids, "response", "left_anti").select("id")),
        (
            "resources_without_answer",
            t.url_based_resource.join(
                distinct_ans.filter(F.col("prompt_type") == "photo").select(F.col("response").alias("uuid")).distinct(),
                "uuid",
                "left_anti",
            ).select("id"),
        ),
    ]
    out = None
    for name, df in parts:
        rows = df.select(F.lit(name).alias("check"), F.col("id"))
        out = rows if out is None else out.unionByName(rows)
    return out


CHECKS = (
    "repeated_responses", "repeated_answers", "answers_without_response", "responses_unknown_campaign",
    "responses_unknown_user", "photos_without_resource", "resources_without_answer",
)


def response_integrity_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counts per integrity check (0 when clean); the offending ids are written apart, partitioned by check."""
    t = Tables(spark, root)
    folder = work_folder(spark, "response_integrity_check", out)
    offenders = write_table(integrity_offenders(t), f"{folder}/offenders", partition_by=("check",))
    counts = offenders.groupBy("check").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(c,) for c in CHECKS], "check string")
    return names.join(counts, "check", "left").select("check", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def approx_campaign_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign with responses: exact response count and an estimate of distinct responding users."""
    t = Tables(spark, root)
    return approx_distinct_users(t.responses("campaign_id", "user_id"))
