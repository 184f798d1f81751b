"""Plan properties: results do not depend on the partition count, and report plans stay on the JVM."""

import pytest

from campuspulse.plans import reports
from campuspulse.sources.tables import Tables
from tests.compare import diff

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [reports.class_summary, reports.class_campaign_summary, reports.campaign_participation])
def test_results_do_not_depend_on_partition_count(spark, data_dir, query):
    t = Tables(spark, f"{data_dir}/odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = query(t).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = query(t).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert not diff(one, many)


@pytest.mark.parametrize(
    "query",
    [reports.class_summary, reports.top_classes, reports.class_campaign_summary, reports.campaign_leaderboard,
     reports.class_participation],
)
def test_report_plans_have_no_python_evaluation(spark, data_dir, query):
    plan = _plan(query(Tables(spark, f"{data_dir}/sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_cutoffs_reach_the_parquet_scan(spark, data_dir):
    from campuspulse.plans import recovery

    root = f"{data_dir}/sf0.01"
    after = _plan(recovery.rows_after_job(spark, root))
    assert "PushedFilters: [IsNotNull(upload_timestamp), GreaterThan(upload_timestamp," in after
    t = Tables(spark, root)
    tail = _plan(recovery.incremental_rows(t, {"survey_response": 5, "audit": 7}, "audit_parameter"))
    assert "GreaterThan(audit_id,7)" in tail
    assert "ReadSchema: struct<id:bigint,audit_id:bigint,param_key:string,param_value:string>" in tail
    narrow = _plan(recovery.rows_after_job(spark, root))
    assert "ReadSchema: struct<id:bigint,campaign_id:bigint,upload_timestamp:timestamp_ntz>" in narrow


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    from campuspulse.plans import activity, retention

    t = Tables(spark, f"{data_dir}/sf0.01")
    queries = [
        lambda: reports.class_summary(t).collect(),
        lambda: activity.observer_daily_points(t).collect(),
        lambda: activity.class_response_trend(t).collect(),
        lambda: retention.retention_decisions(retention.inactive_campaigns(t)).select("campaign_id", "decision").collect(),
    ]
    utc = [q() for q in queries]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = [q() for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(utc, local):
        assert not diff(a, b)
