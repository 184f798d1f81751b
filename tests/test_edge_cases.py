"""Hand-computed cases for the report, retention, recovery, provisioning and XML rules.

All names, URNs and accounts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campuspulse.functions.patterns import deployment_regexes
from campuspulse.functions.text import first_upper
from campuspulse.operators import membership as mem
from campuspulse.operators.definitions import classify_definitions
from campuspulse.operators.numbering import number_rows
from campuspulse.operators.provisioning import allocate_usernames, sequential_accounts
from campuspulse.plans import recovery, reports, retention
from campuspulse.sources.schemas import SCHEMAS
from campuspulse.sources.tables import Tables
from tests.tables import ms, write_tables

T0 = dt.datetime(2014, 10, 1, 8, 0, 0)


def _class(i, teacher="smith", subject="math"):
    return {"id": i, "urn": f"urn:class:lausd:2014:fall:school{i}:{teacher}:{subject}:p{i % 6 + 1}", "name": f"Course P{i} T{i}"}


def _student(uid):
    return {"id": uid, "username": f"lausd-{uid:05d}", "password": "h", "enabled": True}


def _response(rid, user, campaign, millis, privacy=1):
    return {
        "id": rid, "user_id": user, "campaign_id": campaign, "client": "android", "epoch_millis": millis,
        "survey_id": "s", "survey": "{}", "launch_context": "{}", "location_status": "unavailable",
        "upload_timestamp": T0 + dt.timedelta(seconds=rid), "last_modified_timestamp": T0, "privacy_state_id": privacy,
        "uuid": f"u{rid}",
    }


@pytest.fixture(scope="module")
def report_tables(spark):
    classes = [_class(1), _class(2), _class(3)]
    users = [_student(u) for u in range(100, 117)] + [{"id": 900, "username": "teacher.one", "password": "h", "enabled": True}]
    members = [{"user_id": u, "class_id": 1, "user_class_role_id": 2} for u in range(100, 116)]
    members += [{"user_id": 900, "class_id": 2, "user_class_role_id": 1}, {"user_id": 116, "class_id": 3, "user_class_role_id": 2}]
    links = [{"id": 1, "campaign_id": 10, "class_id": 1}, {"id": 2, "campaign_id": 20, "class_id": 2}]
    base = ms(T0)
    responses = [
        _response(1, 100, 10, base),
        _response(2, 100, 10, base + 4_320_000, privacy=2),
        _response(3, 900, 20, base),
        _response(4, 116, 10, base),  # a student of class 3 answering class 1's campaign
    ]
    campaigns = [{"id": 10, "urn": "urn:campaign:a", "name": "Alpha Beta Gamma", "xml": "<campaign/>"},
                 {"id": 20, "urn": "urn:campaign:b", "name": "Solo", "xml": "<campaign/>"}]
    root = write_tables(spark, {
        "school_class": classes, "app_user": users, "class_member": members, "campaign_class": links,
        "survey_response": responses + [responses[0]], "campaign": campaigns,
    })
    return Tables(spark, root)


def test_class_summary_rules(report_tables):
    rows = {r["class"]: r for r in reports.class_summary(report_tables).collect()}
    one = rows["Course P1 T1"]
    assert (one.tot_cp, one.act_cp, one.shared, one.total) == (1, 1, 2, 3)
    assert one.act_std == 1 and one.tot_std == 16 and one.pct_active == Decimal("6.3")
    assert one.dur_days == "0.1"
    two = rows["Course P2 T2"]  # only the teacher answered; no students
    assert (two.total, two.act_cp, two.act_std, two.tot_std, two.pct_active) == (1, 0, None, None, None)
    three = rows["Course P3 T3"]  # students but no campaign
    assert (three.tot_cp, three.act_cp, three.shared, three.total) == (0, 0, 0, 0)
    assert (three.last_response, three.dur_days, three.act_std, three.tot_std, three.pct_active) == ("-", "-", 0, 1, Decimal("0.0"))
    assert [r["rank"] for r in sorted(rows.values(), key=lambda r: r["rank"])] == [1, 2, 3]


def test_class_campaign_rows(report_tables):
    rows = reports.class_campaign_summary(report_tables).collect()
    by_class = {r["class"]: r for r in rows}
    assert by_class["Course P1 T1"].campaign == "Alpha Beta"
    assert by_class["Course P3 T3"].campaign is None and by_class["Course P3 T3"].pct_active == "0.0"
    assert (by_class["Course P2 T2"].act_std, by_class["Course P2 T2"].tot_std, by_class["Course P2 T2"].pct_active) == (0, 0, "-")


def test_class_participation_counts_unenrolled_users(report_tables):
    rows = {r["class"]: r for r in reports.class_participation(report_tables, "%lausd%", None).collect()}
    assert rows["Course P1 T1"].active_users == 2  # user 116 is not enrolled in class 1 but answered
    assert rows["Course P3 T3"].active_users is None


def test_top_classes_tie_keeps_lower_urn(spark):
    classes = [{"id": i, "urn": f"urn:class:lausd:2014:fall:s:t{i:02d}:math:p1", "name": f"C{i}"} for i in range(16, 0, -1)]
    root = write_tables(spark, {"school_class": classes})
    rows = reports.top_classes(Tables(spark, root)).collect()
    assert len(rows) == 15
    assert [r["class"] for r in rows] == [f"C{i}" for i in range(1, 16)]


def test_unanchored_subject_matches_teacher_name():
    include, exclude = deployment_regexes("all", "ids", 0)
    import re

    assert re.search("(?i)" + include, "urn:class:lausd:2014:fall:school:davidson:math:p1")
    assert deployment_regexes("2014:fall", "ecs", 0)[0] == ":lausd:.*2014:fall.*(ecs|seminar).*"
    assert deployment_regexes("all", "pilotnet", 0) == (":pilotnet.*all.*", " ")


def test_subject_aliases_are_widened_inside_a_longer_subject():
    include, _ = deployment_regexes("2014:fall", "Math|ECS", 0)
    assert include == ":lausd:.*2014:fall.*(math|ecs|seminar).*"


def test_retention_boundaries(spark):
    warn_at = retention.cutoff("2015-04-01", 81)
    delete_at = retention.cutoff("2015-04-01", 90)
    second = dt.timedelta(seconds=1)
    created = {1: warn_at, 2: warn_at + second, 3: delete_at, 4: delete_at - second}
    campaigns = [{"id": i, "urn": f"urn:campaign:public:c{i}", "name": f"C{i}", "creation_timestamp": ts, "xml": "<campaign/>"}
                 for i, ts in created.items()]
    links = [{"id": i, "campaign_id": i, "class_id": 1} for i in created]
    root = write_tables(spark, {"school_class": [{"id": 1, "urn": "urn:class:public", "name": "Public"}],
                                "campaign": campaigns, "campaign_class": links})
    t = Tables(spark, root)
    got = {r.campaign_id: r.decision for r in retention.retention_decisions(retention.inactive_campaigns(t)).collect()}
    assert got == {1: "warn", 3: "warn", 4: "delete"}


def test_audit_restore_keeps_children_with_their_parent(spark):
    target = {
        "audit": [{"id": i} for i in (9, 14)],
        "audit_parameter": [{"id": 100, "audit_id": 9}],
        "audit_extra": [{"id": 50, "audit_id": 9}],
    }
    dumped = {
        "audit": [{"id": 11}, {"id": 13}],
        "audit_parameter": [{"id": 7, "audit_id": 11}, {"id": 8, "audit_id": 13}],
        "audit_extra": [{"id": 3, "audit_id": 13}],
    }

    def frames(tables):
        return {
            n: spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[n].fields) for r in rows], SCHEMAS[n])
            for n, rows in tables.items()
        }

    out = recovery.restore_audit(frames(target), frames(dumped), mark=10)
    parents = {r.id: r.new_id for r in out["audit"].collect()}
    assert parents == {11: 15, 13: 17}
    params = {r.id: (r.new_id, r.parent_id) for r in out["audit_parameter"].collect()}
    assert params == {7: (101, 15), 8: (102, 17)}
    assert {r.id: r.parent_id for r in out["audit_extra"].collect()} == {3: 17}


def test_sequential_accounts_padding(spark):
    requests = spark.createDataFrame([("u", 10, 95, "urn:class:x"), ("v", 0, 1, "urn:class:y")],
                                     "base string, count int, start int, class_urn string")
    names = [r.username for r in sequential_accounts(requests).collect()]
    assert names == ["u95", "u96", "u97", "u98", "u99", "u100", "u101", "u102", "u103", "u104"]


def test_first_upper(spark):
    row = spark.range(1).select(first_upper(F.lit("mcDonald")).alias("x"), first_upper(F.lit("")).alias("y")).first()
    assert (row.x, row.y) == ("McDonald", "")


def test_roster_teacher_and_grants(spark):
    classes = [{"id": 1, "urn": "urn:class:lausd:2014:fall:s:t:ids:p1", "name": "Ids P1"},
               {"id": 2, "urn": "urn:class:lausd:2014:fall:s:u:ids:p2", "name": "Ids P2"}]
    users = [{"id": 1, "username": "lausd-a", "password": "h", "enabled": True},
             {"id": 5, "username": "lausd-b", "password": "h", "enabled": True},
             {"id": 7, "username": "lausd-t", "password": "h", "enabled": True}]
    members = [{"user_id": 7, "class_id": 1, "user_class_role_id": 1}, {"user_id": 1, "class_id": 1, "user_class_role_id": 2},
               {"user_id": 5, "class_id": 1, "user_class_role_id": 2}, {"user_id": 1, "class_id": 2, "user_class_role_id": 2}]
    t = Tables(spark, write_tables(spark, {"school_class": classes, "app_user": users, "class_member": members}))
    roster = {r.class_id: r for r in mem.class_roster(t.school_class, t.class_member, t.app_user, "ids").collect()}
    assert roster[1].teacher == "lausd-t" and roster[2].teacher is None
    assert roster[1].members == ["lausd-a", "lausd-b", "lausd-t"]
    keys = {r.class_id: r.key for r in mem.pseudonymise_classes(mem.class_roster(t.school_class, t.class_member, t.app_user, "ids")).collect()}
    assert keys == {1: "urn.class.lausd.2014.fall.lausd-t.ids.p1", 2: "urn.class.lausd.2014.fall.unknown.ids.p2"}
    required = t.app_user.filter(F.col("id").isin(1, 5)).select(F.col("id").alias("user_id"), "username")
    grants = mem.grant_memberships(t.school_class, t.class_member, t.app_user, ":ids:", required).collect()
    assert sorted((g.class_id, g.user_id, g.user_class_role_id) for g in grants) == [(2, 1, 1), (2, 5, 1)]
    updated = mem.apply_grants(t.class_member, spark.createDataFrame(grants))
    assert mem.grant_memberships(t.school_class, updated, t.app_user, ":ids:", required).count() == 0


def test_definition_guards(spark):
    ok_nested = ("<campaign><surveys><survey><contentList><repeatableSet><prompt><promptType>single_choice</promptType>"
                 "</prompt></repeatableSet></contentList></survey></surveys></campaign>")
    bad = ("<campaign><surveys><survey><contentList><prompt><promptType>multi_choice</promptType><properties/>"
           "</prompt></contentList></survey></surveys></campaign>")
    junk = "<campaign/><x>"
    cut = "<campaign><surveys>"
    df = spark.createDataFrame([(1, "a", ok_nested), (2, "b", bad), (3, "c", junk), (4, "d", cut)], "id long, urn string, xml string")
    got = {r.campaign_id: (r.status, r.n_bad) for r in classify_definitions(df).collect()}
    assert got == {1: ("ok", 0), 2: ("malformed", 1), 3: ("unparseable", None), 4: ("unparseable", None)}


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_number_rows_matches_a_global_row_number(spark, partitions):
    df = spark.range(0, 500, numPartitions=partitions).select(
        (F.col("id") * 7919 % 101).alias("k"), F.col("id"), (F.col("id") % 3).alias("g")
    )
    got = {(r.id): r.n for r in number_rows(df, [F.col("k").asc(), F.col("id").asc()], "n").collect()}
    expected = sorted(range(500), key=lambda i: (i * 7919 % 101, i))
    assert got == {i: pos + 1 for pos, i in enumerate(expected)}
    grouped = number_rows(df, [F.col("k").desc(), F.col("id").asc()], "n", partition_by=("g",)).collect()
    for g in range(3):
        ids = sorted((r.id for r in grouped if r.g == g), key=lambda i: (-(i * 7919 % 101), i))
        assert {r.id: r.n for r in grouped if r.g == g} == {i: p + 1 for p, i in enumerate(ids)}


def test_allocation_is_unique_and_fails_when_names_run_out(spark):
    taken = spark.createDataFrame([(f"x{d}",) for d in range(7)], "username string")
    rows = spark.createDataFrame([(f"r{i}",) for i in range(3)], "name string")
    names = [r.username for r in allocate_usernames(rows, ["name"], taken, "x", 1, seed=3).collect()]
    assert sorted(names) == ["x7", "x8", "x9"]
    more = spark.createDataFrame([(f"r{i}",) for i in range(4)], "name string")
    with pytest.raises(ValueError):
        allocate_usernames(more, ["name"], taken, "x", 1, seed=3)
    again = [r.username for r in allocate_usernames(rows.repartition(3), ["name"], taken, "x", 1, seed=3).collect()]
    assert sorted(again) == sorted(names)


def test_number_rows_is_consistent_with_sparse_range_sampling(spark):
    # Sampling only one key per partition makes range bounds depend on the input order; the numbering must not.
    spark.conf.set("spark.sql.execution.rangeExchange.sampleSizePerPartition", "1")
    try:
        left = spark.range(0, 3000, numPartitions=6).select((F.col("id") * 7 % 3000).alias("id"))
        right = spark.range(0, 3000, numPartitions=5).select(F.col("id"), (F.col("id") % 13).alias("k"))
        joined = left.join(right, "id", "left").repartition(7)
        rows = number_rows(joined, [F.col("k").asc(), F.col("id").asc()], "n").collect()
        assert sorted(r.n for r in rows) == list(range(1, 3001))
        order = sorted(rows, key=lambda r: (r.k, r.id))
        assert [r.n for r in order] == list(range(1, 3001))
    finally:
        spark.conf.unset("spark.sql.execution.rangeExchange.sampleSizePerPartition")


def test_latency_percentiles_within_rank_error(spark, data_dir):
    from campuspulse.plans.activity import audit_request_latency

    root = f"{data_dir}/sf0.01"
    got = audit_request_latency(Tables(spark, root)).collect()
    values = {}
    for r in spark.read.parquet(f"{root}/audit.parquet").select(
        "uri", F.to_date("db_timestamp").alias("day"), (F.col("respond_millis") - F.col("received_millis")).alias("ms")
    ).collect():
        values.setdefault((r.uri, r.day), []).append(r.ms)
    assert {(r.uri, r.day) for r in got} == set(values)
    for r in got:
        xs = sorted(values[(r.uri, r.day)])
        assert r.requests == len(xs) and r.max_ms == xs[-1]
        for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            lo = xs[max(0, int(p * len(xs)) - 1 - len(xs) // 1000)]
            hi = xs[min(len(xs) - 1, int(p * len(xs)) + 1 + len(xs) // 1000)]
            assert lo <= v <= hi


def test_unparseable_payloads_are_rejected(spark):
    from campuspulse.plans.exports import parse_payloads

    # Made-up upload payloads: one valid survey with control characters and emoji, one truncated upload.
    good = (
        '[{"survey_key":"k1","location_status":"valid","time":1,"timezone":"UTC","survey_id":"s",'
        '"survey_launch_context":{"launch_time":1,"active_triggers":[]},'
        '"responses":[{"prompt_id":"p","value":"tab\\there \\u00e9 \\ud83d\\ude00"}]}]'
    )
    cut = '[{"survey_key":"k2","responses":[{"prompt_id"'
    answers, rejected = parse_payloads(spark.createDataFrame([(good,), (cut,)], "payload string"))
    rows = answers.collect()
    assert [(r.survey_key, r.prompt_id, r.value) for r in rows] == [("k1", "p", "tab\there é 😀")]
    assert rows[0].launch_context == '{"launch_time":1,"active_triggers":[]}'
    assert [r.payload for r in rejected.collect()] == [cut]


def test_batch_campaign_reports_equal_single_deployments(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.1")
    deployments = (("2014:fall", "math", 1), ("2014:spring", "science", 0))
    batch = reports.deployment_campaign_reports(t, deployments)
    for semester, subject, list_all in deployments:
        single = reports.class_campaign_summary(t, semester, subject, list_all).collect()
        part = batch.filter((F.col("semester") == semester) & (F.col("subject") == subject)).drop("semester", "subject")
        assert sorted(single) == sorted(part.collect())


def test_sequential_account_defaults_and_separator(spark):
    requests = spark.createDataFrame([("guest", 3, ".")], "base string, count int, separator string")
    rows = sequential_accounts(requests).collect()
    assert [(r.username, r.class_urn) for r in rows] == [("guest.0", "urn:class:public"), ("guest.1", "urn:class:public"), ("guest.2", "urn:class:public")]


def test_response_scan_rejects_rows_missing_required_columns(spark):
    from campuspulse.plans.checks import response_scan

    good = _response(1, 10, 7, 1000)
    copy = dict(good)
    no_user = dict(_response(2, 10, 7, 1000), user_id=None)
    no_time = dict(_response(3, 10, 7, 1000), upload_timestamp=None)
    root = write_tables(spark, {"survey_response": [good, copy, no_user, no_time]})
    import tempfile

    out = tempfile.mkdtemp(prefix="scan-") + "/run"
    valid = response_scan(spark, root, out=out).collect()
    assert [r.id for r in valid] == [1]
    assert sorted(r.id for r in spark.read.parquet(f"{out}/rejected").collect()) == [2, 3]
