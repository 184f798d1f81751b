"""Weekly retention sweep of the public class's campaigns.

Inactive campaigns (no response in 270 days, not protected) are labelled by age: created before the 90-day cutoff
-> 'delete', otherwise from the 81-day cutoff -> 'warn'; younger ones drop out. Cutoffs are UTC midnights of the
``as_of`` date minus whole days. Deleted campaigns are archived and their authors notified; nothing is deleted here.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.functions.text import csv_line, file_key
from campuspulse.functions.xml import fact
from campuspulse.plans.archives import pack
from campuspulse.plans.exports import stored_images
from campuspulse.plans.output import write_table
from campuspulse.session import checkpoint_root, work_folder
from campuspulse.sources.tables import Tables

PUBLIC_CLASS = "urn:class:public"
PROTECTED = ("urn:campaign:public:snack", "urn:campaign:public:media")
AS_OF = "2015-04-01"
INACTIVE_DAYS, WARN_DAYS, DELETE_DAYS = 270, 81, 90


def cutoff(as_of: str, days: int) -> dt.datetime:
    """Midnight (UTC, no zone) of ``as_of`` minus ``days`` days."""
    return dt.datetime.combine(dt.date.fromisoformat(as_of) - dt.timedelta(days=days), dt.time())


def _epoch_ms(moment: dt.datetime) -> int:
    return int(moment.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def inactive_campaigns(
    t: Tables, class_urn: str = PUBLIC_CLASS, protected: Sequence[str] = PROTECTED, as_of: str = AS_OF
) -> DataFrame:
    """Campaigns given to the class, less the protected URNs, with no response whose device time is at or after the
    270-day cutoff. Campaigns without responses are inactive. Adds n_responses (all responses, repeated ids once)."""
    since_ms = _epoch_ms(cutoff(as_of, INACTIVE_DAYS))
    class_ids = t.school_class.filter(F.col("urn") == class_urn).select(F.col("id").alias("class_id"))
    linked = t.campaign_class.join(class_ids, "class_id", "left_semi").select("campaign_id").distinct()
    campaigns = (
        t.campaign.filter(~F.col("urn").isin(list(protected)))
        .withColumnRenamed("id", "campaign_id")
        .join(linked, "campaign_id", "left_semi")
    )
    responses = t.responses("campaign_id", "epoch_millis")
    recent = responses.filter(F.col("epoch_millis") >= F.lit(since_ms)).select("campaign_id").distinct()
    counts = responses.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_responses"))
    return (
        campaigns.join(recent, "campaign_id", "left_anti")
        .join(counts, "campaign_id", "left")
        .withColumn("n_responses", F.coalesce("n_responses", F.lit(0)).cast("long"))
    )


def retention_decisions(inactive: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Adds decision 'delete' (created strictly before the 90-day cutoff) or 'warn' (not after the 81-day cutoff);
    campaigns created after the 81-day cutoff drop out."""
    # Literals parsed from text, so they do not depend on the session or process time zone.
    warn_from = F.to_timestamp_ntz(F.lit(cutoff(as_of, WARN_DAYS).isoformat(sep=" ")))
    delete_before = F.to_timestamp_ntz(F.lit(cutoff(as_of, DELETE_DAYS).isoformat(sep=" ")))
    created = F.col("creation_timestamp")
    return inactive.filter(created <= warn_from).withColumn(
        "decision", F.when(created < delete_before, F.lit("delete")).otherwise(F.lit("warn"))
    )


def retention_notices(decisions: DataFrame, users: DataFrame) -> DataFrame:
    """One outbox row per decision to the first author's email (NULL when unknown), with '<key>.xml' attached for
    deletions."""
    first_author = F.when(F.size("author_usernames") > 0, F.element_at("author_usernames", 1))
    emails = users.select(F.col("username").alias("_author"), F.col("email_address").alias("to_email")).dropDuplicates(
        ["_author"]
    )
    deleting = F.col("decision") == "delete"
    return (
        decisions.withColumn("_author", first_author)
        .join(emails, "_author", "left")
        .select(
            "campaign_id",
            "decision",
            "name",
            "to_email",
            F.when(deleting, F.concat(file_key(F.col("urn")), F.lit(".xml"))).alias("attachment"),
            F.when(deleting, F.format_string("Campaign %s has been archived for deletion", F.col("name")))
            .otherwise(F.format_string("Campaign %s will be deleted soon", F.col("name")))
            .alias("subject"),
            F.when(
                deleting,
                F.format_string(
                    "Your campaign %s (%s) had no responses for nine months and is archived for deletion. "
                    "Its definition is attached.",
                    F.col("name"),
                    F.col("urn"),
                ),
            )
            .otherwise(
                F.format_string(
                    "Your campaign %s (%s) has had no responses for nine months and will be deleted unless it is "
                    "used again.",
                    F.col("name"),
                    F.col("urn"),
                )
            )
            .alias("body"),
        )
    )


# -- archives --------------------------------------------------------------------------------------------------------

RESPONSE_CSV_HEADER = "survey_response_id,user_id,survey_id,prompt_id,prompt_type,response,epoch_millis,upload_timestamp,privacy"


def campaign_archives(t: Tables, decisions: DataFrame, folder: str, images: DataFrame | None = None) -> DataFrame:
    """Write a private '<key>.zip' per deleted campaign with campaign.xml, responses.csv (when it has responses) and
    photos.zip (when it also has a photo prompt); returns (campaign_id, archive, member, size).

    ``images`` holds (uuid, content), by default the stored images; photos without one are left out of photos.zip.
    A response without answers has one line with empty answer fields.
    """
    checkpoint_root(decisions.sparkSession)
    deleted = decisions.filter(F.col("decision") == "delete").select(
        "campaign_id",
        F.concat(file_key(F.col("urn")), F.lit(".zip")).alias("archive"),
        F.coalesce("xml", F.lit("")).alias("xml"),
        "n_responses",
        F.coalesce(fact("has_photo"), F.lit(False)).alias("has_photo"),
    ).checkpoint()
    responses = t.responses("campaign_id", "user_id", "survey_id", "epoch_millis", "upload_timestamp", "privacy_state_id").join(
        deleted.select("campaign_id", "archive", "has_photo"), "campaign_id"
    )
    answers = t.answers("survey_response_id", "prompt_id", "prompt_type", "response")
    rows = responses.join(answers, responses["id"] == answers["survey_response_id"], "left")
    line = csv_line(
        responses["id"], F.col("user_id"), F.col("survey_id"), F.col("prompt_id"), F.col("prompt_type"),
        F.col("response"), F.col("epoch_millis"), F.date_format("upload_timestamp", "yyyy-MM-dd HH:mm:ss"),
        F.when(F.col("privacy_state_id") == 1, "shared").when(F.col("privacy_state_id") == 2, "private"),
    )
    photos = rows.filter("has_photo AND prompt_type = 'photo'").select("archive", F.col("response").alias("uuid")).distinct()
    photos = photos.join(stored_images(t) if images is None else images, "uuid")

    def pieces(df: DataFrame, member: str, content: Column, file: Column | None = None, place: Column | None = None) -> DataFrame:
        return df.select(
            "archive",
            F.lit(member).alias("member"),
            (F.lit(None) if file is None else file).cast("string").alias("file"),
            (F.lit(None) if place is None else place).cast("struct<response: long, answer: long>").alias("place"),
            content.cast("binary").alias("content"),
        )

    answered = deleted.filter("n_responses > 0")
    parts = [
        pieces(deleted, "campaign.xml", F.col("xml")),
        pieces(answered, "responses.csv", F.lit(RESPONSE_CSV_HEADER + "\n")),
        pieces(rows, "responses.csv", F.concat(line, F.lit("\n")), place=F.struct(responses["id"], answers["id"])),
        pieces(answered.filter("has_photo"), "photos.zip", F.lit(None), file=F.lit("")),
        pieces(photos, "photos.zip", F.col("content"), file=F.concat("uuid", F.lit(".jpg"))),
    ]
    packed = pack(reduce(DataFrame.unionByName, parts), folder)
    return packed.join(deleted.select("campaign_id", "archive"), "archive").select("campaign_id", "archive", "member", "size")


# -- entry points taking (spark, root) -------------------------------------------------------------------------------


def inactive_campaigns_job(spark: SparkSession, root: str) -> DataFrame:
    """Inactive public campaigns as of 2015-04-01."""
    return inactive_campaigns(Tables(spark, root)).select("campaign_id", "urn", "creation_timestamp", "n_responses")


def retention_decisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Retention decisions for public campaigns as of 2015-04-01."""
    return retention_decisions(inactive_campaigns(Tables(spark, root))).select("campaign_id", "decision")


def retention_notices_job(spark: SparkSession, root: str) -> DataFrame:
    """Outbox rows for the retention decisions as of 2015-04-01."""
    t = Tables(spark, root)
    return retention_notices(retention_decisions(inactive_campaigns(t)), t.app_user)


def campaign_archives_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archives of the campaigns to delete as of 2015-04-01."""
    t = Tables(spark, root)
    folder = work_folder(spark, "campaign_archives", out)
    decisions = retention_decisions(inactive_campaigns(t))
    return write_table(campaign_archives(t, decisions, f"{folder}/archives"), f"{folder}/members")


def retention_sweep(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The weekly sweep: decision table, one archive per deleted campaign and one outbox notice per decision, all
    written under one run folder. Returns the decision table."""
    t = Tables(spark, root)
    folder = work_folder(spark, "retention_sweep", out)
    decisions = write_table(
        retention_decisions(inactive_campaigns(t)).select(
            "campaign_id", "urn", "name", "decision", "creation_timestamp", "xml", "author_usernames", "n_responses"
        ),
        f"{folder}/decisions",
    )
    write_table(campaign_archives(t, decisions, f"{folder}/archives"), f"{folder}/archive_members")
    write_table(retention_notices(decisions, t.app_user), f"{folder}/outbox")
    return decisions.select("campaign_id", "urn", "decision", "creation_timestamp")
