"""Deployment participation reports.

A deployment is a set of classes picked by semester and subject. For each class the reports join three independent
aggregates -- response measures (reduced per campaign first), enrolment and student activity -- and number the rows.
Numbering uses ``number_rows`` (a distributed sort with per-partition offsets); the top-k reports use a distributed
top-k (``orderBy().limit()``), which keeps only k rows per partition. The functions taking ``Tables`` accept any
deployment parameters; the ``*_report`` / ``*_job`` functions at the end run them on a folder of tables with the
parameters of the standard reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuspulse.functions.numbers import percent_tenths, span_days_tenths, tenths_text, tenths_to_decimal
from campuspulse.functions.patterns import deployment_regexes, like_filter, matches_ci
from campuspulse.operators import aggregates as agg
from campuspulse.operators.filters import deployment_filter, student_members, urn_like_filter
from campuspulse.operators.numbering import number_rows
from campuspulse.plans.output import write_table
from campuspulse.session import work_folder
from campuspulse.sources.tables import Tables

SUMMARY_COLUMNS = [
    "rank", "class", "tot_cp", "act_cp", "shared", "total", "last_response", "dur_days", "act_std", "tot_std",
    "pct_active",
]
LAST_RESPONSE_FORMAT = "MM-dd-yy HH:mm"


def _response_columns(t: Tables) -> DataFrame:
    """Distinct responses with the columns the response measures use."""
    return t.responses("campaign_id", "privacy_state_id", "upload_timestamp", "epoch_millis")


def _pairs(t: Tables) -> DataFrame:
    """Distinct (user, campaign) pairs straight from the raw table (copies share both values)."""
    return agg.answered_pairs(t.survey_response)


def class_measures(t: Tables, classes: DataFrame) -> DataFrame:
    """Every measure of the class summary, unformatted, one row per class of ``classes`` (empty ones included).

    Columns: class_id, urn, name, n_campaigns, shared, total, last_upload, min_ms, max_ms, n_students,
    active_students, active_campaigns.
    """
    responses = _response_columns(t)
    links = agg.class_links(t.campaign_class, classes)
    per_class = agg.class_response_measures(links, agg.campaign_response_measures(responses))
    students = student_members(t.class_member, t.app_user).join(
        classes.select(F.col("id").alias("class_id")), "class_id", "left_semi"
    )
    enrolment = students.groupBy("class_id").agg(F.count(F.lit(1)).alias("n_students"))
    activity = agg.class_activity(links, _pairs(t), students)
    return (
        classes.select(F.col("id").alias("class_id"), "urn", "name")
        .join(per_class, "class_id", "left")
        .join(enrolment, "class_id", "left")
        .join(activity, "class_id", "left")
    )


def format_summary(measures: DataFrame) -> DataFrame:
    """The summary's display columns (all but rank) from ``class_measures``; keeps class_id and urn for ordering."""
    has_resp = F.col("last_upload").isNotNull()
    has_students = F.col("n_students").isNotNull()
    return measures.select(
        "class_id",
        "urn",
        F.col("name").alias("class"),
        F.coalesce("n_campaigns", F.lit(0)).cast("long").alias("tot_cp"),
        F.coalesce("active_campaigns", F.lit(0)).cast("long").alias("act_cp"),
        F.coalesce("shared", F.lit(0)).cast("long").alias("shared"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.when(has_resp, F.date_format("last_upload", LAST_RESPONSE_FORMAT)).otherwise(F.lit("-")).alias(
            "last_response"
        ),
        F.when(has_resp, tenths_text(span_days_tenths(F.col("max_ms"), F.col("min_ms")))).otherwise(F.lit("-")).alias(
            "dur_days"
        ),
        F.when(has_students, F.coalesce("active_students", F.lit(0))).cast("long").alias("act_std"),
        F.col("n_students").cast("long").alias("tot_std"),
        F.when(
            has_students,
            tenths_to_decimal(percent_tenths(F.coalesce("active_students", F.lit(0)), F.col("n_students")), 5),
        ).alias("pct_active"),
    )


def _by_urn():
    return [F.lower(F.col("urn")).asc(), F.col("class_id").asc()]


def _by_total():
    return [F.col("total").desc(), F.lower(F.col("urn")).asc(), F.col("class_id").asc()]


def class_summary(t: Tables, semester="all", subject: str = "all", list_all: int = 0) -> DataFrame:
    """One numbered row per class of a deployment, in URN order (case ignored, ties by class id)."""
    classes = deployment_filter(t.school_class, semester, subject, list_all)
    rows = format_summary(class_measures(t, classes))
    return number_rows(rows, _by_urn(), "rank").select(*SUMMARY_COLUMNS)


def top_classes(t: Tables, semester="all", subject: str = "all", list_all: int = 0, k: int = 15) -> DataFrame:
    """The k classes of a deployment with most responses (ties by URN, then id), numbered 1..k."""
    classes = deployment_filter(t.school_class, semester, subject, list_all)
    top = format_summary(class_measures(t, classes)).orderBy(*_by_total()).limit(k)
    # At most k rows remain, so this window is bounded by k.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_by_total()))).select(*SUMMARY_COLUMNS)


CAMPAIGN_COLUMNS = [
    "item", "class", "campaign", "shared", "total", "last_response", "dur_days", "act_std", "tot_std", "pct_active",
]


def _campaign_order():
    return [
        F.lower(F.col("urn")).asc(),
        F.col("campaign_name").asc_nulls_first(),
        F.col("campaign_id").asc_nulls_first(),
        F.col("class_id").asc(),
    ]


def class_campaign_summary(t: Tables, semester="all", subject: str = "all", list_all: int = 0) -> DataFrame:
    """Per (class, linked campaign) of a deployment; a class without campaigns gives one row with a null campaign."""
    classes = deployment_filter(t.school_class, semester, subject, list_all)
    return number_rows(class_campaign_rows(t, classes), _campaign_order(), "item").select(*CAMPAIGN_COLUMNS)


def class_campaign_rows(t: Tables, classes: DataFrame) -> DataFrame:
    """The per-(class, campaign) rows of ``classes`` before numbering (keeps class_id, urn and campaign keys)."""
    responses = _response_columns(t)
    links = agg.class_links(t.campaign_class, classes)
    measures = agg.campaign_response_measures(responses)
    students = student_members(t.class_member, t.app_user).join(
        classes.select(F.col("id").alias("class_id")), "class_id", "left_semi"
    )
    enrolment = students.groupBy("class_id").agg(F.count(F.lit(1)).alias("n_students"))
    active = (
        _pairs(t)
        .join(students.select("user_id", "class_id"), "user_id", "inner")
        .join(links, ["campaign_id", "class_id"], "left_semi")
        .groupBy("class_id", "campaign_id")
        .agg(F.count(F.lit(1)).alias("active_students"))
    )
    names = t.campaign.select(F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"))
    rows = (
        classes.select(F.col("id").alias("class_id"), "urn", F.col("name").alias("class"))
        .join(links, "class_id", "left")
        .join(names, "campaign_id", "left")
        .join(measures, "campaign_id", "left")
        .join(active, ["class_id", "campaign_id"], "left")
        .join(enrolment, "class_id", "left")
    )
    has_resp = F.col("last_upload").isNotNull()
    tot_std = F.coalesce("n_students", F.lit(0)).cast("long")
    act_std = F.coalesce("active_students", F.lit(0)).cast("long")
    shaped = rows.select(
        "class_id",
        "urn",
        "campaign_id",
        "campaign_name",
        "class",
        F.substring_index(F.col("campaign_name"), " ", 2).alias("campaign"),
        F.coalesce("shared", F.lit(0)).cast("long").alias("shared"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.when(has_resp, F.date_format("last_upload", LAST_RESPONSE_FORMAT)).otherwise(F.lit("-")).alias(
            "last_response"
        ),
        F.when(has_resp, tenths_text(span_days_tenths(F.col("max_ms"), F.col("min_ms")))).otherwise(F.lit("-")).alias(
            "dur_days"
        ),
        act_std.alias("act_std"),
        tot_std.alias("tot_std"),
        F.when(tot_std > 0, tenths_text(percent_tenths(act_std, tot_std))).otherwise(F.lit("-")).alias("pct_active"),
    )
    return shaped


# What tells two deployments apart.
DEPLOYMENT = ("semester", "subject", "list_all")
DEFAULT_DEPLOYMENTS = (("2014:fall", "math", 1), ("2014:fall", "ids", 1), ("2014:fall", "science", 1))


def deployment_reports(
    t: Tables,
    deployments: Sequence[tuple[str, str, int]] = DEFAULT_DEPLOYMENTS,
    grains: Sequence[str] = ("summary", "top15"),
    k: int = 15,
) -> DataFrame:
    """Summary and top-k reports for a list of deployments in one job, numbered within each (deployment, grain).

    Class measures are computed once for the union of all deployments' classes, then tagged with every deployment
    each class belongs to (``_tagged_classes``).
    """
    tagged = _tagged_classes(t, deployments)
    summary = format_summary(class_measures(t, tagged.select("id", "urn", "name").dropDuplicates(["id"])))
    # One row per (deployment, class): materialised once so the summary and every top-k read it instead of
    # recomputing the class measures.
    per_dep = summary.join(
        tagged.select(F.col("id").alias("class_id"), *DEPLOYMENT), "class_id", "inner"
    ).checkpoint(eager=True)
    parts = []
    if "summary" in grains:
        numbered = number_rows(per_dep, _by_urn(), "rank", partition_by=DEPLOYMENT)
        parts.append(numbered.withColumn("grain", F.lit("summary")))
    if "top15" in grains:
        for semester, subject, list_all in deployments:
            top = (
                per_dep.filter(
                    (F.col("semester") == semester) & (F.col("subject") == subject) & (F.col("list_all") == int(list_all))
                )
                .orderBy(*_by_total())
                .limit(k)
            )
            parts.append(
                top.withColumn("rank", F.row_number().over(Window.orderBy(*_by_total()))).withColumn(
                    "grain", F.lit("top15")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("semester", "subject", "grain", *SUMMARY_COLUMNS)


def _tagged_classes(t: Tables, deployments: Sequence[tuple[str, str, int]]) -> DataFrame:
    """Each class row once per deployment it belongs to (columns id, urn, name, semester, subject), by a narrow
    ``explode`` over the deployment conditions -- no join against the deployment list."""
    tags = []
    for semester, subject, list_all in deployments:
        include, exclude = deployment_regexes(semester, subject, list_all)
        cond = matches_ci(F.col("urn"), include) & ~matches_ci(F.col("urn"), exclude)
        tags.append(F.when(cond, F.struct(
            F.lit(semester).alias("semester"), F.lit(subject).alias("subject"), F.lit(int(list_all)).alias("list_all")
        )))
    return t.school_class.withColumn("_dep", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull()))).select(
        "id", "urn", "name", "_dep.semester", "_dep.subject", "_dep.list_all"
    )


def deployment_campaign_reports(
    t: Tables, deployments: Sequence[tuple[str, str, int]] = DEFAULT_DEPLOYMENTS
) -> DataFrame:
    """The per-(class, campaign) report for a list of deployments in one job, numbered within each deployment."""
    tagged = _tagged_classes(t, deployments)
    rows = class_campaign_rows(t, tagged.select("id", "urn", "name").dropDuplicates(["id"]))
    per_dep = rows.join(tagged.select(F.col("id").alias("class_id"), *DEPLOYMENT), "class_id", "inner")
    numbered = number_rows(per_dep, _campaign_order(), "item", partition_by=DEPLOYMENT)
    return numbered.select("semester", "subject", *CAMPAIGN_COLUMNS)


def _merged_campaigns(t: Tables, include: str, exclude: str | None) -> DataFrame:
    """Campaigns passing the LIKE filter, with the merge key: the name ignoring case and surrounding spaces."""
    return t.campaign.filter(like_filter(F.col("urn"), include, exclude)).select(
        F.col("id").alias("campaign_id"), "urn", "name", F.lower(F.trim(F.col("name"))).alias("name_key")
    )


def _name_measures(campaigns: DataFrame, measures: DataFrame) -> DataFrame:
    return (
        campaigns.join(measures, "campaign_id", "left")
        .groupBy("name_key")
        .agg(
            F.min_by("name", "campaign_id").alias("campaign"),
            F.min("campaign_id").alias("min_id"),
            F.min("urn").alias("min_urn"),
            F.min(F.lower(F.col("urn"))).alias("min_urn_ci"),
            F.coalesce(F.sum("shared"), F.lit(0)).cast("long").alias("shared"),
            F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"),
            F.max("last_upload").alias("last_response"),
            F.min("min_ms").alias("min_ms"),
            F.max("max_ms").alias("max_ms"),
        )
    )


def _floor_days():
    return F.floor((F.col("max_ms") - F.col("min_ms")) / F.lit(86_400_000)).cast("long")


def campaign_leaderboard(t: Tables, include: str = "%lausd:2014:fall%", exclude: str | None = "%:seminar:%") -> DataFrame:
    """Response measures per campaign name (same name ignoring case and surrounding spaces merges), by total."""
    measures = agg.campaign_response_measures(_response_columns(t))
    rows = _name_measures(_merged_campaigns(t, include, exclude), measures).withColumn("period_days", _floor_days())
    order = [F.col("total").desc(), F.col("min_urn").asc(), F.col("min_id").asc()]
    return number_rows(rows, order, "ord").select(
        "ord", "campaign", "shared", "total", "last_response", "period_days"
    )


def campaign_participation(
    t: Tables, include: str = "%lausd:2014:fall%", exclude: str | None = "%:seminar:%"
) -> DataFrame:
    """Leaderboard measures per campaign name plus active users (each credited to the lowest-id campaign of the set
    they answered) and total class memberships of the linked classes."""
    responses = _response_columns(t)
    campaigns = _merged_campaigns(t, include, exclude)
    rows = _name_measures(campaigns, agg.campaign_response_measures(responses))
    keys = campaigns.select("campaign_id", "name_key")
    first_answered = (
        _pairs(t)
        .join(keys.select("campaign_id"), "campaign_id", "left_semi")
        .groupBy("user_id")
        .agg(F.min("campaign_id").alias("campaign_id"))
    )
    active = first_answered.join(keys, "campaign_id", "inner").groupBy("name_key").agg(
        F.count_distinct("user_id").alias("active_users")
    )
    class_sizes = t.class_member.dropDuplicates(["user_id", "class_id"]).groupBy("class_id").agg(
        F.count(F.lit(1)).alias("members")
    )
    total_users = (
        t.campaign_class.select("campaign_id", "class_id")
        .join(keys, "campaign_id", "inner")
        .select("name_key", "class_id")
        .distinct()
        .join(class_sizes, "class_id", "inner")
        .groupBy("name_key")
        .agg(F.sum("members").cast("long").alias("total_users"))
    )
    out = (
        rows.join(active, "name_key", "left")
        .join(total_users, "name_key", "left")
        .withColumn("duration_days", _floor_days())
        .withColumn("active_users", F.when(F.col("active_users") > 0, F.col("active_users")))
        .withColumn("total_users", F.when(F.col("total_users") > 0, F.col("total_users")))
    )
    order = [F.col("min_urn_ci").asc(), F.col("min_id").asc()]
    return number_rows(out, order, "rank").select(
        "rank", "campaign", "shared", "total", "last_response", "duration_days", "active_users", "total_users"
    )


def class_participation(
    t: Tables, include: str = "%lausd:2014:fall%", exclude: str | None = "%:seminar:%"
) -> DataFrame:
    """Older class report: LIKE-filtered classes (empty ones kept) with campaigns, responses, span to one decimal,
    users who answered a linked campaign (enrolled or not) and memberships of any role."""
    classes = t.school_class.filter(like_filter(F.col("urn"), include, exclude))
    responses = _response_columns(t)
    links = agg.class_links(t.campaign_class, classes)
    per_class = agg.class_response_measures(links, agg.campaign_response_measures(responses))
    active = (
        _pairs(t)
        .join(links, "campaign_id", "inner")
        .groupBy("class_id")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    members = (
        t.class_member.join(classes.select(F.col("id").alias("class_id")), "class_id", "left_semi")
        .dropDuplicates(["user_id", "class_id"])
        .groupBy("class_id")
        .agg(F.count(F.lit(1)).alias("total_users"))
    )
    rows = (
        classes.select(F.col("id").alias("class_id"), "urn", F.col("name").alias("class"))
        .join(per_class, "class_id", "left")
        .join(active, "class_id", "left")
        .join(members, "class_id", "left")
        .select(
            "class_id",
            "urn",
            "class",
            F.coalesce("n_campaigns", F.lit(0)).cast("long").alias("campaigns"),
            F.coalesce("shared", F.lit(0)).cast("long").alias("shared"),
            F.coalesce("total", F.lit(0)).cast("long").alias("total"),
            F.col("last_upload").alias("last_response"),
            tenths_to_decimal(span_days_tenths(F.col("max_ms"), F.col("min_ms")), 10).alias("duration_days"),
            F.when(F.col("active_users") > 0, F.col("active_users")).cast("long").alias("active_users"),
            F.when(F.col("total_users") > 0, F.col("total_users")).cast("long").alias("total_users"),
        )
    )
    # Ties on total go by URN in code-point order, then id.
    order = [F.col("total").desc(), F.col("urn").asc(), F.col("class_id").asc()]
    return number_rows(rows, order, "rank").select(
        "rank", "class", "campaigns", "shared", "total", "last_response", "duration_days", "active_users",
        "total_users",
    )


# -- entry points taking (spark, root) -------------------------------------------------------------------------------


def class_summary_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deployment ('all', 'all', 0) class summary, written as a table."""
    report = class_summary(Tables(spark, root))
    return write_table(report, work_folder(spark, "class_summary_report", out))


def top_classes_report(spark: SparkSession, root: str) -> DataFrame:
    """Top-15 classes of the ('all', 'all', 0) deployment."""
    return top_classes(Tables(spark, root))


def class_campaign_report(spark: SparkSession, root: str) -> DataFrame:
    """Per (class, campaign) report of the ('all', 'all', 0) deployment."""
    return class_campaign_summary(Tables(spark, root))


def deployment_report_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The six wiki reports (three deployments x two grains) as one written table."""
    report = deployment_reports(Tables(spark, root))
    return write_table(report, work_folder(spark, "deployment_report_batch", out))


def campaign_leaderboard_report(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard of 2014 fall campaigns, seminars excluded."""
    return campaign_leaderboard(Tables(spark, root))


def campaign_participation_report(spark: SparkSession, root: str) -> DataFrame:
    """Participation per merged campaign name of 2014 fall campaigns, seminars excluded."""
    return campaign_participation(Tables(spark, root))


def class_participation_report(spark: SparkSession, root: str) -> DataFrame:
    """Older class report of 2014 fall classes, seminars excluded."""
    return class_participation(Tables(spark, root))


def _deployment_classes(t: Tables) -> DataFrame:
    return deployment_filter(t.school_class, "all", "all", 0)


def privacy_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Shared, private and total responses."""
    return agg.privacy_totals(Tables(spark, root).responses("privacy_state_id"))


def class_response_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Response measures per class of the ('all', 'all', 0) deployment."""
    t = Tables(spark, root)
    return agg.class_response_stats(_deployment_classes(t), t.campaign_class, _response_columns(t))


def class_enrolment_job(spark: SparkSession, root: str) -> DataFrame:
    """Students per class of the ('all', 'all', 0) deployment."""
    t = Tables(spark, root)
    return agg.class_enrolment(_deployment_classes(t), student_members(t.class_member, t.app_user))


def class_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Active students and campaigns per class of the ('all', 'all', 0) deployment."""
    t = Tables(spark, root)
    classes = _deployment_classes(t)
    links = agg.class_links(t.campaign_class, classes)
    students = student_members(t.class_member, t.app_user)
    return agg.class_activity(links, _pairs(t), students)


def student_members_job(spark: SparkSession, root: str) -> DataFrame:
    """All student memberships."""
    t = Tables(spark, root)
    return student_members(t.class_member, t.app_user)


def campaign_response_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Responses per privacy state of every campaign."""
    t = Tables(spark, root)
    return agg.campaign_response_counts(t.campaign, t.responses("campaign_id", "privacy_state_id"))


def deployment_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Classes of deployment ('2014:fall', 'ecs', 0)."""
    return deployment_filter(Tables(spark, root).school_class, "2014:fall", "ecs", 0).select("id", "urn", "name")


def urn_like_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """2014 spring campaigns outside math."""
    return urn_like_filter(Tables(spark, root).campaign, "%:2014:spring:%", "%:math:%").select("id", "urn", "name")


def class_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of 2014 spring science classes outside period 1."""
    classes = urn_like_filter(Tables(spark, root).school_class, "%lausd:2014:spring:%:science:%", "%:p1")
    return agg.class_count(classes)


CAMPAIGN_DEPLOYMENTS = (("2014:fall", "math", 0), ("2014", "ids", 0), ("2014:fall|2015:spring", "science", 0))


def deployment_campaign_reports_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The per-campaign reports of the three deployments on the wiki, written to one table."""
    folder = work_folder(spark, "deployment_campaign_reports", out)
    return write_table(deployment_campaign_reports(Tables(spark, root), CAMPAIGN_DEPLOYMENTS), f"{folder}/reports")
