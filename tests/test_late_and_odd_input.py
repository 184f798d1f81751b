"""Late uploads, unusual XML, clean tables and interrupted syncs."""

import datetime as dt

import pytest

from campuspulse.operators.definitions import classify_definitions, photo_campaigns
from campuspulse.plans import checks, insights
from campuspulse.plans.reports import _campaign_order, class_campaign_rows, deployment_reports
from campuspulse.sources.schemas import SCHEMAS
from campuspulse.sources.tables import Tables
from campuspulse.streaming import jobs
from tests.tables import write_tables


def test_response_uploaded_long_after_the_others_still_counts(spark, data_dir, tmp_path):
    row = Tables(spark, f"{data_dir}/sf0.001").survey_response.limit(1).collect()[0].asDict()
    links = spark.createDataFrame([(row["campaign_id"], 5)], "campaign_id long, class_id long")
    for number, day in ((1, 20), (2, 1)):
        late = row | {"id": number, "upload_timestamp": dt.datetime(2015, 1, day)}
        spark.createDataFrame([late], SCHEMAS["survey_response"]).write.mode("append").parquet(f"{tmp_path}/in")
        jobs.class_totals_stream(spark, f"{tmp_path}/in", links, f"{tmp_path}/out", f"{tmp_path}/state")
    assert [r.total for r in jobs.read_class_totals(spark, f"{tmp_path}/out").collect()] == [2]


PHOTO = "<campaign><surveys><survey><contentList><prompt><promptType>photo</promptType></prompt></contentList></survey></surveys>"


@pytest.mark.parametrize(
    ("xml", "status", "photo"),
    [
        ("﻿" + PHOTO + "</campaign>", "ok", True),
        ('<!DOCTYPE campaign SYSTEM "other.dtd">' + PHOTO + "<name>&undeclared;</name></campaign>", "ok", True),
        (PHOTO + "<name>&undeclared;</name></campaign>", "unparseable", None),
        (PHOTO, "unparseable", None),
        ("", "unparseable", None),
        ("<other/>", "ok", False),
    ],
)
def test_unusual_xml_is_classified(spark, xml, status, photo):
    rows = spark.createDataFrame([(1, "urn:a", xml)], "id long, urn string, xml string")
    assert classify_definitions(rows).first().status == status
    assert photo_campaigns(rows).first().has_photo == photo


def test_clean_tables_have_no_offenders(spark, tmp_path):
    for name in ("survey_response", "prompt_response", "campaign", "app_user", "url_based_resource"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {r.check: r.n for r in checks.response_integrity_check(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert counts == dict.fromkeys(checks.CHECKS, 0)


def test_deployments_that_differ_in_list_all_are_numbered_apart(spark, data_dir):
    reports = deployment_reports(Tables(spark, f"{data_dir}/sf0.01"), [("all", "all", 0), ("all", "all", 1)], ["summary"])
    ranks = [r["rank"] for r in reports.collect()]
    assert max(ranks) < len(ranks) and ranks.count(1) == 2


def test_research_extract_keeps_users_apart_under_one_secret(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first, again, other = (insights.research_extract(spark, root, secret).collect() for secret in ("a", "a", None))
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert not {r.participant for r in first} & {r.participant for r in other}
    assert not {r.prompt_type for r in first} & {"photo", "text"}
    plan = insights.research_extract(spark, root, "made-up secret")._jdf.queryExecution().toString()
    assert "made-up" not in plan


def test_only_whole_json_texts_are_failed_requests(spark):
    failed = '{"result":"failure","errors":[{"code":"0200"}]}'
    logged = [failed, f" {failed}\n", f"{failed} x", f"{failed}{failed}", f"{failed}],[1", failed.replace('"', "'"), "failure", None]
    root = write_tables(spark, {"audit": [{"id": i, "uri": "/a", "received_millis": 0, "response": r} for i, r in enumerate(logged)]})
    assert [(r.code, r.requests) for r in insights.request_failures(spark, root).collect()] == [("0200", 2)]


def test_campaigns_of_urns_that_differ_in_case_are_ordered_by_name(spark):
    names = {1: ("urn:class:A", "b"), 2: ("urn:class:a", "a")}
    root = write_tables(spark, {
        "school_class": [{"id": i, "urn": urn, "name": f"class {i}"} for i, (urn, _) in names.items()],
        "campaign": [{"id": i, "urn": f"urn:{i}", "name": name} for i, (_, name) in names.items()],
        "campaign_class": [{"id": i, "campaign_id": i, "class_id": i} for i in names],
    })
    rows = class_campaign_rows(Tables(spark, root), Tables(spark, root).school_class)
    assert [r.campaign_name for r in rows.orderBy(*_campaign_order()).collect()] == ["a", "b"]
