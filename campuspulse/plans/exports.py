"""Exports: per-campaign answer CSVs, per-campaign photo archives, and ingest of phone upload payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuspulse.functions.text import csv_line, file_key
from campuspulse.plans.archives import pack, write_texts
from campuspulse.plans.output import write_table
from campuspulse.plans.recovery import campaign_photos
from campuspulse.session import work_folder
from campuspulse.sources.tables import Tables

EXPORT_COLUMNS = [
    "file_key", "survey_response_id", "username", "survey_id", "prompt_id", "prompt_type", "response", "epoch_millis",
    "upload_timestamp", "privacy",
]


def response_rows(t: Tables) -> DataFrame:
    """One row per distinct answer of a distinct response to a known campaign, keyed by the campaign's file key."""
    campaigns = t.campaign.select(F.col("id").alias("campaign_id"), file_key(F.col("urn")).alias("file_key"))
    users = t.app_user.select(F.col("id").alias("user_id"), "username")
    responses = (
        t.responses("user_id", "campaign_id", "survey_id", "epoch_millis", "upload_timestamp", "privacy_state_id")
        .withColumnRenamed("id", "survey_response_id")
        .join(campaigns, "campaign_id", "inner")
        .join(users, "user_id", "left")
    )
    answers = t.answers("survey_response_id", "prompt_id", "prompt_type", "response")
    return answers.join(responses, "survey_response_id", "inner").select(
        "file_key",
        "survey_response_id",
        "username",
        "survey_id",
        "prompt_id",
        "prompt_type",
        "response",
        "epoch_millis",
        "upload_timestamp",
        F.when(F.col("privacy_state_id") == 1, "shared").when(F.col("privacy_state_id") == 2, "private").alias("privacy"),
    )


def write_response_csv(rows: DataFrame, keys: DataFrame, folder: str) -> DataFrame:
    """Write '<file_key>.csv' for every key of ``keys``, with a header and the key's rows in response order.

    Quotes are doubled, spaces kept, and every field holding a separator, quote or line break is quoted. Returns
    (file, size)."""
    named = lambda df: df.withColumn("file", F.concat("file_key", F.lit(".csv")))
    values = [F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") if c == "upload_timestamp" else F.col(c) for c in EXPORT_COLUMNS[1:]]
    order = ("survey_response_id", "prompt_id", "line")
    lines = named(rows).select("file", *order[:-1], csv_line(*values).alias("line"))
    header = named(keys.select("file_key").distinct()).select("file", F.lit(",".join(EXPORT_COLUMNS[1:])).alias("line"))
    return write_texts(lines.unionByName(header, allowMissingColumns=True), folder, *order)


def campaign_keys(t: Tables) -> DataFrame:
    """The file key of every campaign."""
    return t.campaign.select(file_key(F.col("urn")).alias("file_key")).distinct()


def response_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer rows written once as a table, then as one CSV file per campaign key; returns the rows."""
    folder = work_folder(spark, "response_export", out)
    rows = write_table(response_rows(Tables(spark, root)).select(*EXPORT_COLUMNS), f"{folder}/rows")
    write_table(write_response_csv(rows, rows, f"{folder}/csv"), f"{folder}/files")
    return rows


def stored_images(t: Tables) -> DataFrame:
    """(uuid, url, content): the stored bytes of each image; of several resources with one uuid, the lowest id that has any."""
    files = t.image_file.filter(F.octet_length("content") > 0)
    resources = t.url_based_resource.select(F.col("id").alias("resource_id"), "uuid", "url")
    first = resources.join(files.select("resource_id"), "resource_id", "left_semi").groupBy("uuid").agg(
        F.min("resource_id").alias("resource_id"), F.min_by("url", "resource_id").alias("url")
    )
    return files.join(first, "resource_id").select("uuid", "url", "content")


def as_members(photos: DataFrame) -> DataFrame:
    """``photos`` (archive, member, content) in the layout that ``pack`` takes: one piece per member."""
    return photos.select("archive", "member", F.lit(None).cast("string").alias("file"), F.lit(0).alias("place"), "content")


def photo_members(t: Tables) -> DataFrame:
    """(archive, member, uuid, url): one member per distinct photo of each campaign key, with the url of its lowest id."""
    keys = t.campaign.select(F.col("id").alias("campaign_id"), file_key(F.col("urn")).alias("key"))
    photos = campaign_photos(t, None).join(keys, "campaign_id")
    member = [F.concat("key", F.lit("_photos.zip")).alias("archive"), F.concat("uuid", F.lit(".jpg")).alias("member"), "uuid"]
    return photos.groupBy(*member).agg(F.min_by("url", "id").alias("url"))


def photo_export(spark: SparkSession, root: str, out: str | None = None, image_folder: str | None = None) -> DataFrame:
    """One '<key>_photos.zip' per campaign with photos, holding the stored images. With an ``image_folder`` their bytes are
    read from the files there whose paths are the photos' URLs. Returns (archive, member, url, found)."""
    t = Tables(spark, root)
    folder = work_folder(spark, "photo_export", out)
    members = photo_members(t)
    if image_folder:
        # ``file:/x`` and ``file:///x`` name one file.
        place = lambda column: F.regexp_replace(column, "^file:/+", "/")
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(image_folder)
        images = files.filter("length > 0").select(place("path").alias("place"), "content")
        photos = members.join(images, place("url") == F.col("place"), "left")
    else:
        images = stored_images(t).withColumnRenamed("url", "image_url")
        photos = members.join(images, "uuid", "left").withColumn("url", F.coalesce("image_url", "url"))
    listing = write_table(photos.select("archive", "member", "url", F.col("content").isNotNull().alias("found")), f"{folder}/members")
    write_table(pack(as_members(photos), f"{folder}/zips"), f"{folder}/packed")
    return listing


def campaign_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export everything: per campaign key a CSV of its answers and '<key>_photos.zip' with its stored images.

    Returns for every key the numbers of answers, packed photos, their bytes, and photos named without an image.
    """
    t = Tables(spark, root)
    folder = work_folder(spark, "campaign_export", out)
    rows = write_table(response_rows(t).select(*EXPORT_COLUMNS), f"{folder}/rows")
    keys = write_table(campaign_keys(t), f"{folder}/keys")
    write_table(write_response_csv(rows, keys, f"{folder}/csv"), f"{folder}/files")
    taken = (F.col("prompt_type") == "photo") & ~F.col("response").isin("SKIPPED", "NOT_DISPLAYED")
    named = rows.filter(taken).select("file_key", F.col("response").alias("uuid")).distinct()
    photos = named.join(stored_images(t), "uuid", "left").select(
        F.concat("file_key", F.lit("_photos.zip")).alias("archive"), F.concat("uuid", F.lit(".jpg")).alias("member"), "content"
    )
    # Every key gets an archive, even an empty one.
    every = keys.select(F.concat("file_key", F.lit("_photos.zip")).alias("archive"), F.lit("").alias("member"), F.lit(None).cast("binary").alias("content"))
    photos = photos.unionByName(every)
    packed = write_table(pack(as_members(photos), f"{folder}/zips"), f"{folder}/packed")
    per_key = packed.groupBy(F.regexp_replace("archive", "_photos[.]zip$", "").alias("file_key")).agg(
        F.count("*").alias("photos"), F.sum("size").alias("photo_bytes")
    )
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (
        t.campaign.select(file_key(F.col("urn")).alias("file_key")).distinct()
        .join(rows.groupBy("file_key").agg(F.count("*").alias("answers")), "file_key", "left")
        .join(named.groupBy("file_key").agg(F.count("*").alias("named")), "file_key", "left")
        .join(per_key, "file_key", "left")
        .select(
            "file_key", number("answers"), number("photos"), number("photo_bytes"),
            (number("named") - number("photos")).alias("missing_photos"),
        )
    )


# -- upload payloads -------------------------------------------------------------------------------------------------

PAYLOAD_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("survey_key", T.StringType()),
            T.StructField("location_status", T.StringType()),
            T.StructField("time", T.LongType()),
            T.StructField("timezone", T.StringType()),
            T.StructField("survey_id", T.StringType()),
            T.StructField("survey_launch_context", T.StringType()),
            T.StructField(
                "responses",
                T.ArrayType(T.StructType([T.StructField("prompt_id", T.StringType()), T.StructField("value", T.StringType())])),
            ),
        ]
    )
)
LAUNCH_CONTEXT_SCHEMA = T.StructType(
    [
        T.StructField("launch_time", T.LongType()),
        T.StructField("launch_timezone", T.StringType()),
        T.StructField("active_triggers", T.ArrayType(T.StringType())),
    ]
)
INGEST_COLUMNS = ["survey_key", "survey_id", "time", "timezone", "location_status", "launch_context", "prompt_id", "value"]


def read_surveys(payloads: DataFrame, column: str = "payload") -> DataFrame:
    """``payloads`` with the parsed ``_surveys`` and whether they are ``_good``: at least one survey, and no time or
    responses of another type."""
    surveys = F.from_json(F.col(column), PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})
    # Read as text, a value of the wrong type is present; read by its type, it is null.
    as_text = F.from_json(F.col(column), "array<struct<time: string, responses: string>>")
    mistyped = F.zip_with(
        "_surveys",
        as_text,
        lambda typed, text: typed.isNull()
        | (typed.time.isNull() & text.time.isNotNull())
        | (typed.responses.isNull() & text.responses.isNotNull()),
    )
    good = (F.size("_surveys") > 0) & ~F.exists(mistyped, lambda bad: bad)
    return payloads.withColumn("_surveys", surveys).withColumn("_good", F.coalesce(good, F.lit(False)))


def parse_payloads(payloads: DataFrame, column: str = "payload") -> tuple[DataFrame, DataFrame]:
    """(answers, rejected) from JSON upload payloads: one answer row per (survey, response); a payload that fails to
    parse, holds no survey, or has a time or responses of another type goes to ``rejected`` unchanged. The launch
    context is kept as compact JSON text."""
    parsed = read_surveys(payloads, column)
    rejected = parsed.filter("NOT _good").drop("_surveys", "_good")
    surveys = parsed.filter("_good").select(F.explode("_surveys").alias("s"))
    answers = surveys.select(
        F.col("s.survey_key").alias("survey_key"),
        F.col("s.survey_id").alias("survey_id"),
        F.col("s.time").alias("time"),
        F.col("s.timezone").alias("timezone"),
        F.col("s.location_status").alias("location_status"),
        F.col("s.survey_launch_context").alias("launch_context"),
        F.explode("s.responses").alias("r"),
    ).select(*INGEST_COLUMNS[:6], F.col("r.prompt_id").alias("prompt_id"), F.col("r.value").alias("value"))
    return answers, rejected


def upload_ingest(payloads: DataFrame, column: str = "payload") -> tuple[DataFrame, DataFrame]:
    """Turn phone upload payloads into answer rows; returns (answers, rejected payloads). See ``parse_payloads``."""
    return parse_payloads(payloads, column)
