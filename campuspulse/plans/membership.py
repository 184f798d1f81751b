"""Membership jobs: class search, rosters, role lists, sync policy, required members and pseudonymous history
export."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuspulse.operators import membership as mem
from campuspulse.operators.filters import class_search as search
from campuspulse.plans.output import write_table
from campuspulse.session import qualified, work_folder
from campuspulse.sources.tables import Tables

HISTORY_EXCLUDED = ("urn:class:pilotnet:IDS_PD:2014",)
REQUIRED_USER_IDS = (1, 5)


def class_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Both search modes over the class table, tagged with the mode."""
    classes = Tables(spark, root).school_class
    by_regex = search(classes, regex=":ids:").withColumn("mode", F.lit("regex"))
    by_term = search(classes, contains="ids", exclude_urns=["urn:class:public"]).withColumn("mode", F.lit("search"))
    return by_regex.unionByName(by_term).select("mode", F.col("id").alias("class_id"), "urn", "name")


def class_roster_job(spark: SparkSession, root: str) -> DataFrame:
    """Rosters of the classes found by 'ids' (teacher and 'lausd-' members)."""
    t = Tables(spark, root)
    return mem.class_roster(t.school_class, t.class_member, t.app_user, "ids", HISTORY_EXCLUDED, "lausd-")


def class_role_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-update role lists of every class."""
    t = Tables(spark, root)
    return mem.class_role_list(t.class_member, t.app_user)


def policy_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts picked by the sync policy."""
    t = Tables(spark, root)
    return mem.policy_accounts(t.app_user, t.class_member, t.school_class)


def required_users(users: DataFrame, ids=REQUIRED_USER_IDS) -> DataFrame:
    """(user_id, username) of the required accounts."""
    return users.filter(F.col("id").isin(list(ids))).select(F.col("id").alias("user_id"), "username")


def classes_missing_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Classes matching ':ids:' that lack one of the required accounts."""
    t = Tables(spark, root)
    return mem.classes_missing_users(t.school_class, t.class_member, t.app_user, ":ids:", required_users(t.app_user))


def grant_memberships_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Grant rows for classes lacking a required user; the next membership table version is written with them."""
    t = Tables(spark, root)
    folder = work_folder(spark, "grant_memberships", out)
    grants = write_table(
        mem.grant_memberships(t.school_class, t.class_member, t.app_user, ":ids:", required_users(t.app_user)),
        f"{folder}/grants",
    )
    write_table(mem.apply_grants(t.class_member, grants), f"{folder}/class_member")
    return grants


def pseudonymise_classes_job(spark: SparkSession, root: str) -> DataFrame:
    """Pseudonymous folder keys of the classes found by 'ids'."""
    t = Tables(spark, root)
    teachers = mem.class_teachers(t.school_class, t.class_member, t.app_user, "ids", HISTORY_EXCLUDED, "lausd-")
    return mem.pseudonymise_classes(teachers).select("class_id", "urn", "teacher", "key", "rewritten")


# -- analysis-session histories --------------------------------------------------------------------------------------

HISTORY_FILE = ".rstudio/history_database"
HISTORY_SCHEMA = "key string, username string, path string, content binary"
# Bytes of histories that a task holds before it passes them on.
HISTORY_BATCH = 16 << 20


def _history_reader(home: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(home)
        columns = ["key", "username", "path", "content"]
        rows, size = [], 0
        for pdf in batches:
            for key, username in zip(pdf["key"], pdf["username"]):
                # A name that is no folder's own name has no home.
                if username in ("", ".", "..") or "/" in username:
                    continue
                try:
                    with filesystem.open_input_stream(f"{base}/{username}/{HISTORY_FILE}", compression=None) as file:
                        content = file.read()
                except FileNotFoundError:
                    continue
                rows.append((key, username, f"{key}/{username}.txt", content))
                size += len(content)
                if size >= HISTORY_BATCH:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return read


def history_by_class(classes: DataFrame, memberships: DataFrame, users: DataFrame, home: str) -> DataFrame:
    """(key, username, path, content): each matching member's session history filed under the class's pseudonymous key,
    once per (key, username).

    The history of a user is the file ``<home>/<username>/.rstudio/history_database``. Tasks open the files of the members
    that they hold, so nobody lists the homes and no content is sent around. Members without a file are skipped.
    """
    spark = classes.sparkSession
    keyed = mem.pseudonymise_classes(mem.class_teachers(classes, memberships, users, "ids", HISTORY_EXCLUDED, "lausd-"))
    members = mem.class_members_matching(keyed.select("class_id"), memberships, users, "lausd-")
    pairs = keyed.select("class_id", "key").join(members.select("class_id", "username"), "class_id", "inner").select(
        "key", "username"
    ).distinct()
    # The pairs are small but their files are not: a stated number keeps Spark from putting all pairs into one task.
    spread = pairs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "key", "username")
    return spread.mapInPandas(_history_reader(qualified(spark, home)), HISTORY_SCHEMA)


COPY_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("bytes", T.LongType())])


def _file_copier(folder: str):
    def copy(batches):
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(folder)
        for pdf in batches:
            paths, sizes = [], []
            for key, path, content in zip(pdf["key"], pdf["path"], pdf["content"]):
                filesystem.create_dir(f"{base}/{key}", recursive=True)
                if path is None:
                    continue
                data = bytes(content)
                with filesystem.open_output_stream(f"{base}/{path}") as out:
                    out.write(data)
                paths.append(path)
                sizes.append(len(data))
            if paths:
                yield pd.DataFrame({"path": paths, "bytes": pd.Series(sizes, dtype="int64")})

    return copy


def export_histories(keys: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Create one folder per class key and copy each history file into it byte for byte; returns (path, bytes)."""
    empty = keys.select("key").distinct().select("key", F.lit(None).cast("string").alias("path"), F.lit(None).cast("binary").alias("content"))
    rows = empty.unionByName(files.select("key", "path", "content"))
    return rows.mapInPandas(_file_copier(folder), COPY_SCHEMA)
