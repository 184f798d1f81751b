"""Aggregations behind the participation reports and the maintenance jobs.

Responses are always reduced per campaign *before* they meet the campaign-class bridge: the bridge join then sees one
row per campaign instead of every response, and the hot public campaigns are absorbed by the map-side partial
aggregate rather than landing in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuspulse.functions.numbers import MS_PER_DAY


def campaign_response_measures(responses: DataFrame) -> DataFrame:
    """Per campaign: shared and total responses, last upload, least and greatest device time.

    ``responses`` must already hold one row per response id.
    """
    return responses.groupBy("campaign_id").agg(
        F.count_if(F.col("privacy_state_id") == 1).alias("shared"),
        F.count(F.lit(1)).alias("total"),
        F.max("upload_timestamp").alias("last_upload"),
        F.min("epoch_millis").alias("min_ms"),
        F.max("epoch_millis").alias("max_ms"),
    )


def class_links(campaign_class: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct (class_id, campaign_id) links of the chosen classes."""
    ids = classes.select(F.col("id").alias("class_id"))
    return (
        campaign_class.select("class_id", "campaign_id")
        .join(ids, "class_id", "left_semi")
        .dropDuplicates(["class_id", "campaign_id"])
    )


def class_response_measures(links: DataFrame, campaign_measures: DataFrame) -> DataFrame:
    """Per class with at least one link: distinct campaigns and the summed response measures of those campaigns.

    A response counts once for every class that holds its campaign.
    """
    return (
        links.join(campaign_measures, "campaign_id", "left")
        .groupBy("class_id")
        .agg(
            F.count_distinct("campaign_id").alias("n_campaigns"),
            F.coalesce(F.sum("shared"), F.lit(0)).cast("long").alias("shared"),
            F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"),
            F.max("last_upload").alias("last_upload"),
            F.min("min_ms").alias("min_ms"),
            F.max("max_ms").alias("max_ms"),
        )
    )


def class_response_stats(classes: DataFrame, campaign_class: DataFrame, responses: DataFrame) -> DataFrame:
    """Per class (all of ``classes``, empty ones included): linked campaigns, shared and total responses by anyone,
    last upload and the span of device time in days."""
    per_class = class_response_measures(class_links(campaign_class, classes), campaign_response_measures(responses))
    return (
        classes.select(F.col("id").alias("class_id"), "urn")
        .join(per_class, "class_id", "left")
        .select(
            "class_id",
            "urn",
            F.coalesce("n_campaigns", F.lit(0)).cast("long").alias("n_campaigns"),
            F.coalesce("shared", F.lit(0)).cast("long").alias("shared"),
            F.coalesce("total", F.lit(0)).cast("long").alias("total"),
            F.col("last_upload"),
            ((F.col("max_ms") - F.col("min_ms")).cast("double") / MS_PER_DAY).alias("span_days"),
        )
    )


def class_enrolment(classes: DataFrame, students: DataFrame) -> DataFrame:
    """Student memberships per class; a class without students gives no row."""
    ids = classes.select(F.col("id").alias("class_id"))
    return (
        students.join(ids, "class_id", "left_semi")
        .groupBy("class_id")
        .agg(F.count(F.lit(1)).alias("n_students"))
    )


def answered_pairs(responses: DataFrame) -> DataFrame:
    """Distinct (user_id, campaign_id) pairs with at least one response. The pair count is bounded by
    users x campaigns, so this reduces the response table before any join. Repeated copies of a response are
    identical rows, so the raw table can be passed: no separate de-duplication shuffle is needed."""
    return responses.select("user_id", "campaign_id").distinct()


def class_activity(links: DataFrame, pairs: DataFrame, students: DataFrame) -> DataFrame:
    """Per class: distinct students of that class who answered one of its campaigns, and the distinct campaigns they
    answered. Classes without such a response give no row."""
    active = (
        pairs.join(students.select("user_id", "class_id"), "user_id", "inner")
        .join(links, ["campaign_id", "class_id"], "left_semi")
    )
    return active.groupBy("class_id").agg(
        F.count_distinct("user_id").alias("active_students"),
        F.count_distinct("campaign_id").alias("active_campaigns"),
    )


def privacy_totals(responses: DataFrame) -> DataFrame:
    """One row: shared (privacy 1), private (privacy 2) and all responses. The two sums are NULL on empty input."""
    return responses.agg(
        F.sum(F.when(F.col("privacy_state_id") == 1, 1).otherwise(0)).cast("long").alias("shared"),
        F.sum(F.when(F.col("privacy_state_id") == 2, 1).otherwise(0)).cast("long").alias("private"),
        F.count(F.lit(1)).alias("total"),
    )


def class_count(classes: DataFrame) -> DataFrame:
    """One row with the number of classes."""
    return classes.agg(F.count(F.lit(1)).alias("n_classes"))


def campaign_response_counts(campaigns: DataFrame, responses: DataFrame) -> DataFrame:
    """Per campaign (all of ``campaigns``): a map privacy code text -> response count, and its sum (0 when empty)."""
    per_state = responses.groupBy("campaign_id", "privacy_state_id").agg(F.count(F.lit(1)).alias("n"))
    per_campaign = per_state.groupBy("campaign_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("privacy_state_id").cast("string"), F.col("n")))
        ).alias("by_privacy"),
        F.sum("n").alias("total"),
    )
    return campaigns.select(F.col("id").alias("campaign_id"), "urn").join(per_campaign, "campaign_id", "left").select(
        "campaign_id",
        "urn",
        F.coalesce(F.col("by_privacy"), F.create_map().cast("map<string,bigint>")).alias("by_privacy"),
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
    )


def approx_distinct_users(responses: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per campaign: exact response count and a HyperLogLog estimate of distinct users (null users not counted).

    Uses the DataSketches HLL sketch (``hll_sketch_agg``): sketches merge map-side, so a campaign holding a large
    share of all responses costs one small sketch per partition rather than a shuffle of its users. In its sparse
    (coupon) modes the sketch is exact for small counts; with ``lg_k`` 14 the relative standard error of large
    counts is about 0.8%.
    """
    return responses.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("est_users"),
    )
