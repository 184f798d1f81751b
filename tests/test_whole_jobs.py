"""Jobs that write several results: each against a plain statement of what it should give."""

import csv
import io
import re
import xml.etree.ElementTree as ElementTree
from pathlib import Path

from pyspark.sql import functions as F

from campuspulse.operators.provisioning import account_sheet, campaigns_from_classes, teacher_accounts
from campuspulse.plans import recovery, retention
from campuspulse.plans.fanout import campaign_fanout
from campuspulse.sources.tables import Tables
from tests.compare import duckdb_rows


def test_account_sheet_is_one_csv_file(spark, tmp_path):
    rows = [("u2", 'a "b", c', None), ("u10", "line\nbreak", " x "), ("u1", "plain", "p")]
    accounts = spark.createDataFrame(rows, "username string, class_urn string, password string").repartition(3)
    lines = account_sheet(accounts, "class,user,pass", str(tmp_path / "sheet")).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [0, 1, 2, 3]
    (file,) = (tmp_path / "sheet").glob("*.txt")
    read = list(csv.reader(io.StringIO(file.read_text(), newline="")))
    expected = [[urn, name, password or ""] for name, urn, password in sorted(rows)]
    assert read == [["class", "user", "pass"], *expected]
    assert "\n".join(r.line for r in lines) + "\n" == file.read_text()


def test_teacher_accounts_get_free_names(spark):
    # Nine of ten names are taken, so most first choices clash.
    taken = spark.createDataFrame([(f"t-{n:03}",) for n in range(1000) if n % 10], "username string")
    roster = [(str(i), "Same", None, "same@example.org", "north") for i in range(60)]
    columns = "employee_id string, first_name string, last_name string, email string, school_name string"
    rows = teacher_accounts(spark.createDataFrame(roster, columns), taken, "urn:class:public", "t-", 3, seed=1).collect()
    assert sorted((r.employee_id, r.first_name, r.last_name, r.email, r.organization) for r in rows) == sorted(roster)
    names = {r.username for r in rows}
    assert len(names) == 60 and all(re.fullmatch(r"t-\d\d0", name) for name in names)
    assert all(
        r.personal_id == r.employee_id and r.class_creation_privilege and r.user_setup_privilege and r.role == "restricted"
        for r in rows
    )


def _refused(xml):
    try:
        root = ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return "not well-formed"
    return "own identity" if {"campaignName", "campaignUrn"} & {child.tag for child in root} else None


def test_fan_out_refuses_definitions_with_an_identity(spark, data_dir, tmp_path):
    t = Tables(spark, f"{data_dir}/sf0.01")
    definitions = t.campaign.select(F.col("id").alias("definition_id"), "name", "xml")
    texts = {r.definition_id: r.xml for r in definitions.collect()}
    regex, out = ":fall:.*:math", str(tmp_path / "out")
    created = campaign_fanout(spark, t.school_class, definitions, regex, out).collect()
    refused = {r.definition_id: r.reason for r in spark.read.parquet(f"{out}/refused").collect()}
    assert refused == {i: _refused(xml) for i, xml in texts.items() if _refused(xml)}
    one = campaigns_from_classes(t.school_class, definitions.limit(1).select("definition_id", "name"), regex)
    classes = {r.class_id for r in one.filter("status = 'ok'").collect()}
    accepted = texts.keys() - refused.keys()
    assert classes and accepted and len(created) == len(classes) * len(accepted)
    assert {(r.definition_id, r.class_id) for r in created} == {(i, c) for i in accepted for c in classes}
    assert spark.read.parquet(f"{out}/campaign_class").count() == len(created)


def test_observer_rows_keep_all_columns(spark, data_dir):
    target = Tables(spark, f"{data_dir}/sf0.001").observer_stream_data
    most = target.agg(F.max("id")).first()[0]
    dumped, mark = target.filter(F.col("id") > most // 2), most // 2
    restored = recovery.restore_observer({"observer_stream_data": target}, {"observer_stream_data": dumped}, mark)
    back = restored.withColumn("id", F.col("id") - (most - mark))
    assert restored.columns == target.columns and restored.filter(F.col("id") <= most).count() == 0
    assert back.exceptAll(dumped).count() == dumped.exceptAll(back).count() == 0 < dumped.count()


def test_answers_follow_their_restored_response(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    names = ("survey_response", "prompt_response", "url_based_resource")
    marks = recovery.high_water_marks(t)
    targets = {name: t.table(name).dropDuplicates(["id"]) for name in names}
    dumped = {name: recovery.incremental_rows(t, marks, name) for name in names}
    appended = recovery.restore_responses(targets, dumped, marks["survey_response"])
    rows = recovery.restore_report(appended, "survey_response").collect()
    new = {(r.table_name, r.old_id): r.new_id for r in rows}
    parent = {r.id: r.survey_response_id for r in dumped["prompt_response"].collect()}
    assert len(new) == len(rows) == len({(r.table_name, r.new_id) for r in rows})
    assert parent and all(
        r.parent_id == (new["survey_response", parent[r.old_id]] if r.table_name == "prompt_response" else None) for r in rows
    )
    for name in names:
        most = targets[name].agg(F.max("id")).first()[0]
        assert min(r.new_id for r in rows if r.table_name == name) > most


def test_sweep_archives_and_notifies(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    decisions = retention.retention_sweep(spark, root, str(tmp_path / "sweep")).collect()
    sql = (Path(retention.__file__).parent / "retention_decisions.sql").read_text()
    assert sorted((r.campaign_id, r.decision) for r in decisions) == sorted(duckdb_rows(root, sql)[1])
    deleted = {r.urn.replace(":", "_") + ".zip" for r in decisions if r.decision == "delete"}
    assert deleted and {p.name for p in (tmp_path / "sweep/archives").glob("*.zip")} == deleted
    notices = spark.read.parquet(str(tmp_path / "sweep/outbox")).collect()
    assert sorted((r.campaign_id, r.decision) for r in notices) == sorted((r.campaign_id, r.decision) for r in decisions)
