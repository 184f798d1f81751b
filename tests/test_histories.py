"""Session histories filed by class."""

from campuspulse.plans.membership import export_histories, history_by_class
from campuspulse.sources.tables import Tables
from tests.tables import write_tables

# Made-up classes: one whose URN gives way to a pseudonym, one kept as it is and one that is not searched.
URNS = ["urn:class:lausd:2014:spring:school:teacher:ids:p1", "urn:class:other:ids", "urn:class:other:ecs"]
USERS = ["lausd-teacher", "lausd-one", "lausd-two", "guest", "../lausd-one"]


def test_histories_are_copied_byte_for_byte(spark, tmp_path):
    root = write_tables(
        spark,
        {
            "school_class": [{"id": i, "urn": urn, "name": urn} for i, urn in enumerate(URNS)],
            "app_user": [{"id": i, "username": name, "enabled": True} for i, name in enumerate(USERS)],
            "class_member": [
                {"user_id": u, "class_id": c, "user_class_role_id": 1 if u == 0 else 2}
                for c, members in enumerate([(0, 1, 1, 2, 3, 4), (1,), (1, 2)])
                for u in members
            ],
        },
    )
    contents = {"lausd-teacher": b"", "lausd-one": b"a\r\n\x00\xff", "guest": b"never read"}
    for name, content in contents.items():
        folder = tmp_path / "homes" / name / ".rstudio"
        folder.mkdir(parents=True)
        (folder / "history_database").write_bytes(content)
    t = Tables(spark, root)
    files = history_by_class(t.school_class, t.class_member, t.app_user, str(tmp_path / "homes"))
    found = {r.path: bytes(r.content) for r in files.collect()}
    other = "urn.class.other.ids/lausd-one.txt"
    assert found[other] == contents["lausd-one"] and len(found) == 3
    keys = spark.createDataFrame([(path.split("/")[0],) for path in found] + [("empty.class",)], "key string")
    sizes = {r.path: r.bytes for r in export_histories(keys, files, f"file://{tmp_path}/classes").collect()}
    assert sizes == {path: len(content) for path, content in found.items()}
    for path, content in found.items():
        assert (tmp_path / "classes" / path).read_bytes() == content
    assert (tmp_path / "classes/empty.class").is_dir()
    assert {path.split("/")[1] for path in found if path != other} == {"lausd-teacher.txt", "lausd-one.txt"}
