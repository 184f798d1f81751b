"""Data-quality views of answers and passive location data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuspulse.functions.numbers import percent_tenths, tenths_half_up, tenths_to_decimal
from campuspulse.functions.xml import survey_prompts
from campuspulse.operators.aggregates import class_links
from campuspulse.operators.filters import deployment_filter
from campuspulse.sources.tables import Tables


def prompt_skip_rates(t: Tables) -> DataFrame:
    """Per (campaign, prompt, prompt type): answers, skipped ('SKIPPED') and not displayed ('NOT_DISPLAYED') counts
    and the skipped share in percent (half up, one decimal). Prompts skipped far more often than their neighbours
    usually have a broken label or option list. Answers and responses count once per id; answers whose response is
    missing are left out."""
    responses = t.responses("campaign_id", "survey_id").withColumnRenamed("id", "survey_response_id")
    answers = t.answers("survey_response_id", "prompt_id", "prompt_type", "response")
    per_prompt = (
        answers.join(responses, "survey_response_id", "inner")
        .groupBy("campaign_id", "prompt_id", "prompt_type")
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.count_if(F.col("response") == "SKIPPED").alias("skipped"),
            F.count_if(F.col("response") == "NOT_DISPLAYED").alias("not_displayed"),
        )
    )
    return per_prompt.withColumn("skipped_pct", tenths_to_decimal(percent_tenths(F.col("skipped"), F.col("answers")), 5))


def observer_daily_points(t: Tables) -> DataFrame:
    """Per user and UTC day of device time: distinct points (a point re-sent with the same uid counts once),
    points with a location, and the first and last device time (ms). The shared kiosk account is a hot key; the
    aggregate is combined map-side before the shuffle and the distinct count is split into two phases."""
    points = t.observer_stream_data.select(
        "user_id",
        # UTC day from epoch milliseconds by integer arithmetic: independent of the session time zone.
        F.date_from_unix_date(F.floor(F.col("time") / F.lit(86_400_000)).cast("int")).alias("day"),
        "uid",
        "time",
        (F.col("location_latitude").isNotNull() & F.col("location_longitude").isNotNull()).alias("located"),
    )
    per_uid = points.groupBy("user_id", "day", "uid").agg(
        F.max(F.col("located").cast("int")).alias("located"), F.min("time").alias("t0"), F.max("time").alias("t1")
    )
    return per_uid.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("located").cast("long").alias("located_points"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
    )


def prompt_skip_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Skip rates per campaign prompt over the tables under ``root``."""
    return prompt_skip_rates(Tables(spark, root))


def observer_daily_points_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily passive-point counts per user over the tables under ``root``."""
    return observer_daily_points(Tables(spark, root))


def class_response_trend(t: Tables, semester="all", subject: str = "all", list_all: int = 0) -> DataFrame:
    """Per deployment class and upload week (Monday): responses, shared responses and distinct responding users of
    the class's campaigns. Responses are reduced per (campaign, week) -- and to distinct (campaign, week, user)
    for the user count -- before they meet the campaign-class bridge."""
    classes = deployment_filter(t.school_class, semester, subject, list_all)
    links = class_links(t.campaign_class, classes)
    # Monday of the upload week; TIMESTAMP_NTZ -> DATE carries no time zone.
    day = F.to_date(F.col("upload_timestamp"))
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    counts = (
        t.responses("campaign_id", "privacy_state_id", "upload_timestamp")
        .withColumn("week", week)
        .groupBy("campaign_id", "week")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("privacy_state_id") == 1).alias("s"))
    )
    users = t.survey_response.select("campaign_id", "user_id", week.alias("week")).distinct()
    per_class = (
        links.join(counts, "campaign_id", "inner")
        .groupBy("class_id", "week")
        .agg(F.sum("n").cast("long").alias("responses"), F.sum("s").cast("long").alias("shared"))
    )
    active = links.join(users, "campaign_id", "inner").groupBy("class_id", "week").agg(
        F.count_distinct("user_id").alias("users")
    )
    return per_class.join(active, ["class_id", "week"], "inner").select("class_id", "week", "responses", "shared", "users")


def audit_request_latency(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Per request path and UTC day: requests, median and 95th percentile of the server time
    (respond - received, ms) and the maximum. Percentiles are approximate (Greenwald-Khanna summaries merged
    map-side, rank error about 1/accuracy), so a busy path costs a bounded summary per partition."""
    latency = (F.col("respond_millis") - F.col("received_millis")).alias("ms")
    rows = t.audit.select("uri", F.to_date("db_timestamp").alias("day"), latency)
    return rows.groupBy("uri", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("ms", 0.5, accuracy).alias("p50_ms"),
        F.percentile_approx("ms", 0.95, accuracy).alias("p95_ms"),
        F.max("ms").alias("max_ms"),
    )


def class_response_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly responses per class of the ('all', 'all', 0) deployment."""
    return class_response_trend(Tables(spark, root))


def audit_request_latency_job(spark: SparkSession, root: str) -> DataFrame:
    """Request latency percentiles per path and day."""
    return audit_request_latency(Tables(spark, root))


UNANSWERED = ("SKIPPED", "NOT_DISPLAYED")


def campaign_completion(t: Tables) -> DataFrame:
    """Per campaign with responses: prompts in its definition (direct prompts of contentList; NULL when the XML is
    not well-formed), responses, answered prompts per response (mean, half up to one decimal) and complete
    responses: every prompt of the survey that was taken is answered, or was not displayed because of earlier answers.
    Surveys abandoned half way show up as a low share of complete responses. Answers and responses count once per id;
    SKIPPED and NOT_DISPLAYED are not answers."""
    responses = t.responses("campaign_id", "survey_id").withColumnRenamed("id", "survey_response_id")
    answered = (
        t.answers("survey_response_id", "prompt_id", "response")
        .filter("response <> 'SKIPPED'")
        .groupBy("survey_response_id", "prompt_id")
        .agg(F.bool_or(~F.col("response").isin(list(UNANSWERED))).alias("answered"))
        .groupBy("survey_response_id")
        .agg(F.count_if("answered").alias("answered"), F.count(F.lit(1)).alias("settled"))
    )
    surveys = t.campaign.select(F.col("id").alias("campaign_id"), survey_prompts("xml").alias("surveys"))
    prompts = surveys.select(
        "campaign_id",
        "surveys",
        F.aggregate("surveys", F.lit(0), lambda total, s: total + s.prompts).alias("prompts"),
    )
    per_response = responses.join(answered, "survey_response_id", "left").join(prompts, "campaign_id", "left")
    n_answered = F.coalesce(F.col("answered"), F.lit(0))
    own = F.filter("surveys", lambda s: s.survey_id == F.col("survey_id"))
    needed = F.when(F.size(own) > 0, F.get(own, F.lit(0)).prompts)
    per_campaign = per_response.groupBy("campaign_id").agg(
        F.first("prompts").alias("prompts"),
        F.count(F.lit(1)).alias("responses"),
        F.sum(n_answered).alias("_answered"),
        F.count_if(needed.isNotNull() & (F.coalesce("settled", F.lit(0)) >= needed)).alias("complete_responses"),
    )
    return per_campaign.select(
        "campaign_id",
        "prompts",
        "responses",
        tenths_to_decimal(tenths_half_up(F.col("_answered"), F.col("responses")), 10).alias("answered_per_response"),
        "complete_responses",
    )


def campaign_completion_job(spark: SparkSession, root: str) -> DataFrame:
    """Prompt completion per campaign."""
    return campaign_completion(Tables(spark, root))


def observer_provider_mix(t: Tables) -> DataFrame:
    """Per UTC day of device time and location provider ('unknown' when empty or null): distinct passive points
    (a re-sent uid counts once) and their share of the day's points in percent (half up, one decimal). A sudden
    shift between providers usually means a device setting changed for many phones at once."""
    day = F.date_from_unix_date(F.floor(F.col("time") / F.lit(86_400_000)).cast("int"))
    provider = F.when(F.coalesce(F.trim(F.col("location_provider")), F.lit("")) == "", F.lit("unknown")).otherwise(
        F.col("location_provider")
    )
    points = (
        t.observer_stream_data.select(day.alias("day"), provider.alias("provider"), "uid")
        .groupBy("day", "provider")
        .agg(F.count_distinct("uid").alias("points"))
    )
    # One row per (day, provider): the per-day window holds a handful of providers.
    day_total = F.sum("points").over(Window.partitionBy("day"))
    return points.select(
        "day", "provider", "points", tenths_to_decimal(percent_tenths(F.col("points"), day_total), 5).alias("share_pct")
    )


def observer_provider_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Location-provider shares per day."""
    return observer_provider_mix(Tables(spark, root))
