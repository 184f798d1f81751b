"""Archives and restores on small made-up tables: images arrive in the zips, new table versions are whole."""

import datetime as dt
import io
import os
import tracemalloc
import zipfile

import pytest

from campuspulse.plans import archives, exports, recovery, retention
from campuspulse.sources.tables import Tables
from tests.tables import write_tables

PHOTO_XML = (
    "<campaign><surveys><survey><id>s</id><contentList><prompt><id>p</id><promptType>photo</promptType></prompt>"
    "</contentList></survey></surveys></campaign>"
)
TIME = dt.datetime(2014, 1, 1, 12, 0, 0, 123456)


def _tables(spark, image_folder):
    """One campaign with three responses: two photos, of which one has an image, and no answer at all."""
    resource = {"user_id": 1, "client": "c", "audit_timestamp": TIME, "processed": True}
    response = {"user_id": 1, "campaign_id": 1, "survey_id": "s", "epoch_millis": 5, "upload_timestamp": TIME, "privacy_state_id": 1}
    return write_tables(
        spark,
        {
            "campaign": [{"id": 1, "urn": "urn:campaign:a", "name": "a", "xml": PHOTO_XML, "creation_timestamp": TIME}],
            "survey_response": [response | {"id": k} for k in (1, 2, 3)],
            "prompt_response": [
                {"id": k, "survey_response_id": k, "prompt_id": "p", "prompt_type": "photo", "response": f"u{k}"} for k in (1, 2)
            ],
            "url_based_resource": [resource | {"id": k, "uuid": f"u{k}", "url": f"file://{image_folder}/u{k}.jpg"} for k in (1, 2)],
            "image_file": [{"resource_id": 1, "content": b"picture"}, {"resource_id": 2, "content": b""}],
        },
    )


def test_photo_export_packs_the_images_that_exist(spark, tmp_path):
    images = tmp_path / "images"
    images.mkdir()
    (images / "u1.jpg").write_bytes(b"picture")
    root = _tables(spark, images)
    packed = []
    for run in ("first", "again"):
        rows = exports.photo_export(spark, root, out=str(tmp_path / run), image_folder=str(images)).collect()
        assert {(r.member, r.found) for r in rows} == {("u1.jpg", True), ("u2.jpg", False)}
        packed.append((tmp_path / run / "zips" / "urn_campaign_a_photos.zip").read_bytes())
    assert packed[0] == packed[1]
    with zipfile.ZipFile(io.BytesIO(packed[0])) as archive:
        assert archive.namelist() == ["u1.jpg"] and archive.read("u1.jpg") == b"picture"


def test_photo_export_packs_stored_images(spark, data_dir, tmp_path):
    rows = exports.photo_export(spark, _tables(spark, tmp_path), out=str(tmp_path / "out")).collect()
    assert {(r.member, r.found) for r in rows} == {("u1.jpg", True), ("u2.jpg", False)}
    with zipfile.ZipFile(tmp_path / "out/zips/urn_campaign_a_photos.zip") as archive:
        assert archive.namelist() == ["u1.jpg"] and archive.read("u1.jpg") == b"picture"
    rows = exports.photo_export(spark, f"{data_dir}/sf0.001", out=str(tmp_path / "all")).collect()
    packed = {(a, m) for a in os.listdir(tmp_path / "all/zips") for m in zipfile.ZipFile(tmp_path / "all/zips" / a).namelist()}
    assert packed == {(r.archive, r.member) for r in rows if r.found} and packed


def test_campaign_export_counts_answers_and_images(spark, tmp_path):
    rows = exports.campaign_export(spark, _tables(spark, tmp_path), out=str(tmp_path / "out")).collect()
    assert [tuple(r) for r in rows] == [("urn_campaign_a", 2, 1, 7, 1)]
    written = (tmp_path / "out/csv/urn_campaign_a.csv").read_text().splitlines()
    assert written[0].startswith("survey_response_id,") and [line[0] for line in written[1:]] == ["1", "2"]


def test_one_file_is_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("'a.txt' AS file", "id AS place", "concat('line ', id) AS line")
    written = archives.write_texts(rows.repartition(7), f"file://{tmp_path}/out", "place").collect()
    text = "".join(f"line {i}\n" for i in range(20_000))
    assert [tuple(r) for r in written] == [("a.txt", len(text))] and (tmp_path / "out/a.txt").read_text() == text


def test_a_zip_takes_the_same_memory_for_many_members():
    def packed(new, members):
        stream = io.BytesIO()
        with new(stream) as archive:
            for i in range(members):
                with archive.open(archives._entry(f"é{i}.jpg"), "w", force_zip64=True) as out:
                    out.write(b"picture" * i)
        return stream.getvalue()

    assert packed(archives._Archive, 200) == packed(lambda stream: zipfile.ZipFile(stream, "w"), 200)
    with open(os.devnull, "wb") as nothing, archives._Archive(nothing) as archive:
        tracemalloc.start()
        for i in range(5000):
            archive.writestr(archives._entry(f"{i}.jpg"), b"picture")
        held, _ = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert held < 200_000


def test_campaign_archive_holds_definition_responses_and_photos(spark, tmp_path):
    t = Tables(spark, _tables(spark, tmp_path))
    decisions = t.campaign.selectExpr("id AS campaign_id", "urn", "xml", "3L AS n_responses", "'delete' AS decision")
    rows = retention.campaign_archives(t, decisions, str(tmp_path / "archives")).collect()
    with zipfile.ZipFile(tmp_path / "archives/urn_campaign_a.zip") as archive:
        assert {(r.member, r.size) for r in rows} == {(i.filename, i.file_size) for i in archive.infolist()}
        assert archive.read("campaign.xml").decode() == PHOTO_XML
        lines = archive.read("responses.csv").decode().splitlines()
        assert lines[0] == retention.RESPONSE_CSV_HEADER and [line.split(",")[0] for line in lines[1:]] == ["1", "2", "3"]
        with zipfile.ZipFile(io.BytesIO(archive.read("photos.zip"))) as photos:
            assert photos.namelist() == ["u1.jpg"] and photos.read("u1.jpg") == b"picture"


def test_restore_writes_whole_versions_and_passes_empty_tables(spark, tmp_path):
    root = _tables(spark, tmp_path)
    t = Tables(spark, root)
    marks = recovery.high_water_marks(t)
    recovery.write_dump_lines(recovery.incremental_dump_lines(t, marks), str(tmp_path / "dumps"), 10)
    summary = recovery.recovery_restore(spark, root, str(tmp_path / "dumps"), marks, str(tmp_path / "out")).collect()
    added = {r.table_name: (r.rows_added, r.max_id_after) for r in summary}
    assert added == {name: (0, 0) for name in recovery.RECOVERY_TABLES} | {
        "survey_response": (2, 5), "prompt_response": (1, 3), "url_based_resource": (1, 3)
    }
    version = spark.read.parquet(str(tmp_path / "out/survey_response")).select("id").collect()
    assert sorted(r.id for r in version) == [1, 2, 3, 4, 5]
    assert spark.read.parquet(str(tmp_path / "out/orphans")).count() == 0


def test_a_stopped_restore_leaves_nothing_and_a_rerun_appends_once(spark, tmp_path, monkeypatch):
    root = _tables(spark, tmp_path)
    t = Tables(spark, root)
    marks, out = recovery.high_water_marks(t), str(tmp_path / "out")
    recovery.write_dump_lines(recovery.incremental_dump_lines(t, marks), str(tmp_path / "dumps"), 10)
    write, done = recovery.write_table, []

    def stopped(df, path):
        if len(done) == 3:
            raise RuntimeError("stopped")
        done.append(path)
        return write(df, path)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(recovery, "write_table", stopped)
        recovery.recovery_restore(spark, root, str(tmp_path / "dumps"), marks, out)
    assert not os.path.exists(out)
    first, again = (recovery.recovery_restore(spark, root, str(tmp_path / "dumps"), marks, out).collect() for _ in range(2))
    assert sorted(first) == sorted(again) and spark.read.parquet(f"{out}/survey_response").count() == 5
    with pytest.raises(ValueError, match="collide"):
        recovery.recovery_restore(spark, root, str(tmp_path / "dumps"), marks | {"survey_response": 9}, f"{out}-other")
    assert not os.path.exists(f"{out}-other")


def test_payloads_of_other_types_are_rejected(spark):
    # Made-up upload payloads.
    good = '[{"survey_key":"k","time":1,"responses":[{"prompt_id":"p","value":"v"}]}]'
    bad = ["[]", "{", good.replace('"time":1', '"time":"abc"'), good.replace('[{"prompt_id":"p","value":"v"}]', '"none"')]
    answers, rejected = exports.parse_payloads(spark.createDataFrame([(x,) for x in [good, *bad]], "payload string"))
    assert [r.value for r in answers.collect()] == ["v"]
    assert sorted(r.payload for r in rejected.collect()) == sorted(bad)
