"""Erasure of closed accounts: nothing of theirs is left, everything of others stays."""

import pytest
from pyspark.sql import functions as F

from campuspulse.plans import erasure
from campuspulse.sources.tables import Tables
from tests.tables import write_tables

# Made-up accounts: 2 is closed, 3 is closed but shares its name with the open 4, and 9 is gone from the accounts.
ROWS = {
    "app_user": [
        {"id": 1, "username": "ann", "enabled": True},
        {"id": 2, "username": "bob", "enabled": False},
        {"id": 3, "username": "cat", "enabled": False},
        {"id": 4, "username": "cat", "enabled": True},
    ],
    "class_member": [{"user_id": u, "class_id": 7} for u in (1, 2, 2, 9)],
    "campaign": [
        {"id": 1, "author_usernames": ["bob", None, "ann", "ann", "Bob"]},
        {"id": 2, "author_usernames": ["cat"]},
        {"id": 3},
    ],
    "survey_response": [{"id": 10, "user_id": 1}, {"id": 11, "user_id": 2}, {"id": 11, "user_id": 2}],
    "prompt_response": [{"id": 20, "survey_response_id": 10}, {"id": 21, "survey_response_id": 11}, {"id": 22}],
    "url_based_resource": [{"id": 30, "user_id": 9}, {"id": 31, "user_id": 4}],
    "image_file": [{"resource_id": 30, "content": b"a"}, {"resource_id": 31, "content": b"b"}],
    "audit": [{"id": i} for i in (40, 41, 42)],
    "audit_parameter": [
        {"id": 50, "audit_id": 40, "param_key": "user", "param_value": "bob"},
        {"id": 51, "audit_id": 40, "param_key": "client", "param_value": "phone"},
        {"id": 52, "audit_id": 41, "param_key": "user", "param_value": "cat"},
        {"id": 53, "audit_id": 42, "param_key": "client", "param_value": "bob"},
    ],
    "audit_extra": [{"id": 60, "audit_id": 40}, {"id": 61, "audit_id": 42}],
}


def _ids(spark, root, name, column="id"):
    return sorted(row[0] for row in Tables(spark, root).table(name).select(column).collect())


def test_closed_accounts_leave_no_rows(spark, tmp_path):
    out = str(tmp_path / "out")
    receipts = erasure.account_erasure(spark, write_tables(spark, ROWS), out)
    assert {(r.user_id, r.table_name): r.rows for r in receipts.collect()} == {
        (2, "app_user"): 1, (3, "app_user"): 1, (2, "class_member"): 1, (9, "class_member"): 1, (2, "campaign"): 1,
        (2, "survey_response"): 1, (2, "prompt_response"): 1, (9, "url_based_resource"): 1, (9, "image_file"): 1,
        (2, "audit"): 1, (2, "audit_parameter"): 2, (2, "audit_extra"): 1,
    }
    assert _ids(spark, out, "app_user") == [1, 4] and _ids(spark, out, "class_member", "user_id") == [1]
    assert _ids(spark, out, "prompt_response") == [20, 22] and _ids(spark, out, "image_file", "resource_id") == [31]
    assert _ids(spark, out, "audit_parameter") == [52, 53] and _ids(spark, out, "audit_extra") == [61]
    authors = {r.id: r.author_usernames for r in Tables(spark, out).campaign.collect()}
    assert authors == {1: [None, "ann", "ann", "Bob"], 2: ["cat"], 3: None}


def test_a_second_erasure_finds_nothing(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.001", str(tmp_path / "out")
    before = {r.user_id for r in erasure.account_erasure(spark, root, out).collect()}
    assert before and erasure.account_erasure(spark, out, str(tmp_path / "again")).count() == 0
    kept = Tables(spark, root).observer_stream_data.filter(~F.col("user_id").isin(before))
    assert kept.exceptAll(Tables(spark, out).observer_stream_data).count() == 0


def test_a_stopped_erasure_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    root, out = write_tables(spark, ROWS), str(tmp_path / "out")
    write = erasure.write_table

    def stopped(df, path):
        if path.endswith("audit.parquet"):
            raise RuntimeError("stopped")
        return write(df, path)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(erasure, "write_table", stopped)
        erasure.account_erasure(spark, root, out)
    assert not (tmp_path / "out").exists()
    assert erasure.account_erasure(spark, root, out).count() == 12
    assert erasure.account_erasure(spark, root, out).count() == 12
