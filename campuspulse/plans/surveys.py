"""What was asked, answered and where: results of choice questions, a codebook, and a place on the map for every response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuspulse.functions.json import STRICT, is_json
from campuspulse.functions.xml import choice_options, questions
from campuspulse.sources.tables import Tables

HOUR = 3_600_000
# Milliseconds of a user's points that are searched together; a busy shared account is split into as many parts.
SLICE = 4 * HOUR


def choice_results(t: Tables) -> DataFrame:
    """Per campaign, survey, prompt and option: its label, how often it was picked, and the share of all answers.

    Options come from the definitions and from the answers, so those that nobody picked and those that no definition
    offers are both listed. Equal answers are counted before their lists are read, so the work after that grows with the
    number of different answers.
    """
    prompt = ["campaign_id", "survey_id", "prompt_id"]
    option = [*prompt, "option_key"]
    responses = t.responses("campaign_id", "survey_id").withColumnRenamed("id", "survey_response_id")
    known = responses.join(t.campaign.select(F.col("id").alias("campaign_id")), "campaign_id", "left_semi")
    answers = t.answers("survey_response_id", "prompt_id", "prompt_type", "response").filter(
        F.col("prompt_type").isin("single_choice", "multi_choice") & ~F.col("response").isin("SKIPPED", "NOT_DISPLAYED")
    )
    counted = answers.join(known, "survey_response_id").groupBy(*prompt, "prompt_type", "response").agg(F.count("*").alias("n"))
    listed = F.when(is_json("response"), F.from_json("response", "array<string>", STRICT))
    keys = F.when(F.col("prompt_type") == "single_choice", F.array("response")).otherwise(F.array_distinct(listed))
    picked = (
        counted.select(*prompt, "n", F.explode(keys).alias("option_key"))
        .filter("option_key IS NOT NULL")
        .groupBy(*option)
        .agg(F.sum("n").alias("picked"))
    )
    offered = t.campaign.select(F.col("id").alias("campaign_id"), F.posexplode(choice_options("xml")).alias("place", "offer"))
    first = (
        offered.select("campaign_id", "place", "offer.*")
        .dropna(subset=option)
        .groupBy(*option)
        .agg(F.min_by("label", F.when(F.col("label").isNotNull(), F.col("place"))).alias("label"))
    )
    answered = counted.groupBy(*prompt).agg(F.sum("n").alias("answered"))
    results = first.join(picked, option, "full").join(answered, prompt, "left")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return results.select(
        *option, "label", number("picked").alias("picked"), number("answered").alias("answered"),
        (number("picked") / F.col("answered")).alias("share"),
    )


def campaign_codebook(t: Tables) -> DataFrame:
    """Every question of every campaign: wording, type, number of answers and of different ones, and the range of numbers.

    Questions come from the definitions and from the answers. Equal answers are counted first; the median is exact and
    holds the different numbers of one question in memory.
    """
    prompt = ["campaign_id", "survey_id", "prompt_id"]
    responses = t.responses("campaign_id", "survey_id").withColumnRenamed("id", "survey_response_id")
    known = responses.join(t.campaign.select(F.col("id").alias("campaign_id")), "campaign_id", "left_semi")
    given = t.answers("survey_response_id", "prompt_id", "prompt_type", "response").join(known, "survey_response_id")
    counted = given.groupBy(*prompt, "response").agg(F.count("*").alias("n"), F.count_if(F.col("prompt_type") == "number").alias("as_number"))
    text = F.trim("response")
    number = F.when((F.col("as_number") > 0) & text.rlike(r"^[+-]?[0-9]+([.][0-9]+)?\z"), text.try_cast("double"))
    answered = ~F.col("response").isin("SKIPPED", "NOT_DISPLAYED")
    used = (
        counted.withColumn("number", number)
        .groupBy(*prompt)
        .agg(
            F.sum(F.when(answered, F.col("n"))).alias("answers"),
            F.count_if(answered).alias("distinct_values"),
            F.min("number").alias("minimum"),
            F.percentile("number", 0.5, F.greatest("as_number", F.lit(1))).alias("median"),
            F.max("number").alias("maximum"),
        )
    )
    asked = t.campaign.select(F.col("id").alias("campaign_id"), F.posexplode(questions("xml")).alias("place", "question"))
    wording = F.min_by(F.struct("question.question", "question.declared_type"), "place").alias("first")
    defined = (
        asked.filter("question.survey_id IS NOT NULL AND question.prompt_id IS NOT NULL")
        .groupBy("campaign_id", F.col("question.survey_id").alias("survey_id"), F.col("question.prompt_id").alias("prompt_id"))
        .agg(wording)
    )
    number_of = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return defined.join(used, prompt, "full").select(
        *prompt, "first.question", "first.declared_type", number_of("answers"), number_of("distinct_values"), "minimum", "median", "maximum"
    )


def _nearest_points(responses: DataFrame, points: DataFrame, reach: int) -> DataFrame:
    """(response_id, point) for responses (response_id, user_id, time) with a point of the user within ``reach``.

    Each user's time is cut into slices, and a response goes to all slices within its reach. In a slice one pass forwards
    and one backwards carry along the last point met, as in merging two sorted lists.
    """
    slices = F.sequence(F.floor((F.col("time") - reach) / SLICE), F.floor((F.col("time") + reach) / SLICE))
    asked = responses.select("user_id", "time", F.explode(slices).alias("slice"), "response_id")
    place = F.struct("time", "id", F.col("location_latitude").alias("latitude"), F.col("location_longitude").alias("longitude"))
    # Of several points of one moment only the one with the lowest id can count.
    met = points.groupBy("user_id", "time").agg(F.min_by(place, "id").alias("point"))
    held = met.select("user_id", "time", F.floor(F.col("time") / SLICE).alias("slice"), F.lit(None).cast("long").alias("response_id"), "point")
    slice_of = Window.partitionBy("user_id", "slice")
    carried = lambda *order: F.last("point", ignorenulls=True).over(
        slice_of.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # At one moment points come before responses, in both directions.
    points_first = F.col("response_id").asc_nulls_first()
    both = held.unionByName(asked, allowMissingColumns=True)
    near = both.withColumn("before", carried(F.asc("time"), points_first)).withColumn("after", carried(F.desc("time"), points_first))
    gap = lambda point: F.abs(F.col(f"{point}.time") - F.col("time"))
    found = lambda point: F.when(gap(point) <= reach, F.struct(gap(point).alias("gap_ms"), F.col(point).alias("point")))
    best = F.least(found("before"), found("after"))
    return near.filter("response_id IS NOT NULL").groupBy("response_id").agg(F.min(best).alias("near"))


def response_locations(t: Tables, reach: int = HOUR) -> DataFrame:
    """A place for every response: the one its phone sent, else the user's passive point nearest in time within ``reach``.

    Of points equally near the earlier one counts. Texts that are not JSON hold no location.
    """
    sent = F.when(is_json("location"), F.from_json("location", "latitude double, longitude double", STRICT))
    responses = t.responses("user_id", "epoch_millis", "location").select(
        F.col("id").alias("response_id"), "user_id", F.col("epoch_millis").alias("time"), sent.alias("sent")
    )
    has_place: Column = F.col("sent.latitude").isNotNull() & F.col("sent.longitude").isNotNull()
    points = t.observer_stream_data.filter("location_latitude IS NOT NULL AND location_longitude IS NOT NULL")
    near = _nearest_points(responses.filter(~F.coalesce(has_place, F.lit(False))), points, reach)
    placed = responses.join(near, "response_id", "left")
    pick = lambda name: F.when(has_place, F.col(f"sent.{name}")).otherwise(F.col(f"near.point.{name}")).alias(name)
    source = F.when(has_place, "phone").when(F.col("near").isNotNull(), "passive").otherwise("none")
    return placed.select("response_id", pick("latitude"), pick("longitude"), source.alias("source"), F.col("near.gap_ms").alias("gap_ms"))


def choice_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Choice results of all campaigns."""
    return choice_results(Tables(spark, root))


def response_locations_job(spark: SparkSession, root: str) -> DataFrame:
    """Places of all responses, from passive points up to an hour away where the phone sent none."""
    return response_locations(Tables(spark, root))


def mobility_days(t: Tables, longest: int = HOUR) -> DataFrame:
    """Per user, local day and mode of moving: points, and the time from each to the user's next, if at most ``longest``.

    Each user's time is cut into slices, so that a busy shared account is no single task. The points that begin a slice are
    also shown to the slice before, where they can end a stay but are not counted.
    """
    said = F.try_variant_get(F.try_parse_json("data"), "$.mode", "variant")
    is_text = is_json("data") & (F.schema_of_variant(said) == "STRING")
    mode = F.when(is_text, F.from_json("data", "mode string", STRICT).getField("mode"))
    sent = t.observer_stream_data.select("user_id", "uid", "id", "time", "time_adjusted", F.coalesce(mode, F.lit("unknown")).alias("mode"))
    points = sent.groupBy("user_id", "uid").agg(F.min(F.struct("id", "time", "time_adjusted", "mode")).alias("point")).select("user_id", "point.*")
    own = F.floor(F.col("time") / SLICE)
    slices = F.sequence(F.floor((F.col("time") - longest) / SLICE), own)
    shown = points.select("*", own.alias("own"), F.explode(slices).alias("slice"))
    following = F.lead("time").over(Window.partitionBy("user_id", "slice").orderBy("time", "id"))
    stay = following - F.col("time")
    timed = shown.withColumn("stay", F.when(stay <= longest, stay).otherwise(0)).filter("slice = own")
    day = F.date_from_unix_date(F.floor(F.col("time_adjusted") / (24 * HOUR)).cast("int"))
    return timed.groupBy("user_id", day.alias("day"), "mode").agg(F.count("*").alias("points"), F.sum("stay").alias("duration_ms"))


def campaign_codebook_job(spark: SparkSession, root: str) -> DataFrame:
    """The codebook of all campaigns."""
    return campaign_codebook(Tables(spark, root))


def mobility_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Time per user, day and mode of moving."""
    return mobility_days(Tables(spark, root))
