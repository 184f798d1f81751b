"""Questions that staff, support and researchers ask of the collected responses."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.functions.json import STRICT, is_json
from campuspulse.operators.filters import student_members
from campuspulse.sources.tables import Tables

MILLIS_PER_DAY = 86_400_000
UNANSWERED = ("SKIPPED", "NOT_DISPLAYED")
REQUEST_RESULT = "struct<result:string,errors:array<struct<code:string>>>"


def _utc_date(millis: str) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(millis) / MILLIS_PER_DAY).cast("int"))


def client_mix(spark: SparkSession, root: str) -> DataFrame:
    """Responses per week and client, ignoring case and outer white space of the client's name, to follow which app
    versions are in use."""
    client = F.lower(F.regexp_replace("client", r"^\s+|\s+$", ""))
    week = F.date_trunc("week", "upload_timestamp").cast("date")
    responses = Tables(spark, root).responses("upload_timestamp", "client")
    return responses.groupBy(week.alias("week_start"), client.alias("client")).agg(F.count(F.lit(1)).alias("responses"))


def request_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed requests and their devices per UTC day, path and error code; a failure without codes has the code null.
    Responses that are not valid JSON are no failures."""
    logged = Tables(spark, root).audit.select("received_millis", "uri", "device_id", "response", F.from_json("response", REQUEST_RESULT, STRICT).alias("r"))
    codes = F.array_distinct(F.filter(F.transform("r.errors", lambda e: e.code), lambda c: c.isNotNull()))
    failed = logged.filter((F.col("r.result") == "failure") & is_json("response")).withColumn("codes", F.coalesce(codes, F.array().cast("array<string>")))
    return (
        failed.select(_utc_date("received_millis").alias("day"), "uri", "device_id", F.explode_outer("codes").alias("code"))
        .groupBy("day", "uri", "code")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("device_id").alias("devices"))
    )


def student_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per class and student: the class's campaigns, how many of them the student answered, with how many responses and
    when last, so that teachers can remind those who fall behind."""
    t = Tables(spark, root)
    students = student_members(t.class_member, t.app_user).select("class_id", "user_id").distinct()
    links = t.campaign_class.select("class_id", "campaign_id").distinct()
    given = links.groupBy("class_id").agg(F.count(F.lit(1)).alias("campaigns"))
    answered = t.responses("user_id", "campaign_id", "upload_timestamp").groupBy("user_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("upload_timestamp").alias("last")
    )
    progress = (
        students.join(answered, "user_id")
        .join(links, ["class_id", "campaign_id"], "left_semi")
        .groupBy("class_id", "user_id")
        .agg(F.count(F.lit(1)).alias("answered"), F.sum("n").alias("responses"), F.max("last").alias("last_upload"))
    )
    names = t.app_user.select(F.col("id").alias("user_id"), "username")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (
        students.join(names, "user_id")
        .join(given, "class_id", "left")
        .join(progress, ["class_id", "user_id"], "left")
        .select("class_id", "user_id", "username", number("campaigns"), number("answered"), number("responses"), "last_upload")
    )


def photo_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per class: photo answers with a stored image and without one, and the users behind those without, to find phones
    that fail to upload images."""
    t = Tables(spark, root)
    stored = spark.read.parquet(f"{t.root}/image_file.parquet").filter(F.octet_length("content") > 0)
    images = (
        t.url_based_resource.select(F.col("id").alias("resource_id"), F.col("uuid").alias("response"))
        .join(stored.select("resource_id"), "resource_id", "left_semi")
        .select("response", F.lit(True).alias("stored"))
        .distinct()
    )
    photos = t.prompt_response.filter((F.col("prompt_type") == "photo") & ~F.col("response").isin(*UNANSWERED))
    photos = photos.select("id", "survey_response_id", "response").dropDuplicates(["id"])
    responses = t.responses("user_id", "campaign_id").withColumnRenamed("id", "survey_response_id")
    per_user = (
        photos.join(responses, "survey_response_id")
        .join(images, "response", "left")
        .groupBy("campaign_id", "user_id")
        .agg(F.count("stored").alias("with"), F.count_if(F.col("stored").isNull()).alias("without"))
    )
    links = t.campaign_class.select("class_id", "campaign_id").distinct()
    counted = per_user.join(links, "campaign_id").groupBy("class_id").agg(
        F.sum("with").alias("with_image"),
        F.sum("without").alias("without_image"),
        F.count_distinct(F.when(F.col("without") > 0, F.col("user_id"))).alias("users_without"),
    )
    classes = t.school_class.select(F.col("id").alias("class_id"), F.col("name").alias("class"))
    return classes.join(counted, "class_id").select("class_id", "class", "with_image", "without_image", "users_without")


def _pseudonyms(spark: SparkSession, secret: str) -> Callable[[str], Column]:
    """A column function from ids to pseudonyms.

    The secret reaches the tasks as a broadcast value, so neither the query plan nor the event log holds it.
    """
    shared = spark.sparkContext.broadcast(secret)

    @F.pandas_udf("string")
    def pseudonym(ids: pd.Series) -> pd.Series:
        return ids.map(lambda own: sha256(f"{shared.value}:{own}".encode()).hexdigest())

    return pseudonym


def research_extract(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Shared answers of shared campaigns under pseudonyms, without photos and free text.

    A participant is the keyed hash of the user id: the same ``secret`` gives the same pseudonyms in every run, and
    without it they lead back to no user. Without a ``secret`` each run makes its own and forgets it.
    """
    t = Tables(spark, root)
    secret = secret or secrets.token_hex(32)
    shared = t.campaign.filter("privacy_state = 'shared'").select(F.col("id").alias("campaign_id"))
    responses = (
        t.responses("user_id", "campaign_id", "survey_id", "epoch_millis", "privacy_state_id")
        .filter("privacy_state_id = 1")
        .join(shared, "campaign_id", "left_semi")
        .withColumnRenamed("id", "survey_response_id")
        .withColumn("participant", _pseudonyms(spark, secret)("user_id"))
    )
    answers = t.prompt_response.filter(~F.col("prompt_type").isin("photo", "text"))
    answers = answers.select("id", "survey_response_id", "prompt_id", "prompt_type", "response").dropDuplicates(["id"])
    return answers.join(responses, "survey_response_id").select(
        "participant",
        "campaign_id",
        "survey_id",
        "prompt_id",
        "prompt_type",
        "response",
        _utc_date("epoch_millis").alias("answered_on"),
    )
