"""Server-to-server recovery: extracts, incremental dumps, probes for high-water marks, and restores.

Restores give appended rows fresh keys without a global window: a dumped block of ids is shifted so that it starts
right after the target's current maximum (``new = old - min(dumped) + 1 + max(target)``), which keeps ids unique and
ordered; parents are shifted by one offset and every child's foreign key moves with its parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.operators.filters import first_rows_after, rows_after
from campuspulse.operators.joins import attach_one_row
from campuspulse.plans.archives import write_texts
from campuspulse.plans.output import path_exists, publish, write_table
from campuspulse.session import work_folder
from campuspulse.sources import dumps
from campuspulse.sources.schemas import SCHEMAS
from campuspulse.sources.tables import Tables, distinct_by_id

RECOVERY_TABLES = (
    "survey_response", "prompt_response", "url_based_resource", "audit", "audit_parameter", "audit_extra",
    "observer_stream_data",
)
# Tables whose rows carry their own high-water mark, and the child tables cut on their parent's mark.
MARKED_TABLES = ("survey_response", "url_based_resource", "audit", "observer_stream_data")
PARENT_OF = {"prompt_response": ("survey_response", "survey_response_id"), "audit_parameter": ("audit", "audit_id"),
             "audit_extra": ("audit", "audit_id")}


def _distinct_rows(t: Tables, name: str) -> DataFrame:
    df = t.table(name)
    return df.dropDuplicates(["id"]) if name in ("survey_response", "prompt_response") else df



# -- extracts --------------------------------------------------------------------------------------------------------


def campaign_answers(t: Tables, campaign_ids: Sequence[int]) -> DataFrame:
    """The answer rows (all eight columns) of responses to the chosen campaigns; repeated rows once."""
    responses = t.survey_response.filter(F.col("campaign_id").isin(list(campaign_ids))).select(
        F.col("id").alias("survey_response_id")
    )
    answers = t.prompt_response.join(responses, "survey_response_id", "left_semi")
    return distinct_by_id(answers).select(*SCHEMAS["prompt_response"].names)


def campaign_photos(t: Tables, campaign_ids: Sequence[int] | None) -> DataFrame:
    """Resource rows reached by the chosen campaigns' photo answers (resource uuid = answer text); a resource
    reached by two answers appears twice. ``campaign_ids`` None means every campaign; campaign_id is kept."""
    responses = t.survey_response.select(F.col("id").alias("survey_response_id"), "campaign_id")
    if campaign_ids is not None:
        responses = responses.filter(F.col("campaign_id").isin(list(campaign_ids)))
    photo_answers = (
        distinct_by_id(
            t.prompt_response.filter(F.col("prompt_type") == "photo").select("id", "survey_response_id", "response")
        )
        .join(responses.dropDuplicates(["survey_response_id"]), "survey_response_id", "inner")
        .select(F.col("id").alias("answer_id"), "campaign_id", F.col("response").alias("uuid"))
    )
    return photo_answers.join(t.url_based_resource, "uuid", "inner").select(
        "answer_id", "campaign_id", *SCHEMAS["url_based_resource"].names
    )


def campaign_dump_lines(t: Tables, campaign_ids: Sequence[int]) -> DataFrame:
    """(campaign_id, dump, record_id, line): four dumps per campaign -- its row, its responses, their answers and
    their photo resources."""
    ids = list(campaign_ids)
    campaigns = t.campaign.filter(F.col("id").isin(ids))
    responses = t.survey_response.filter(F.col("campaign_id").isin(ids)).dropDuplicates(["id"])
    owners = responses.select(F.col("id").alias("survey_response_id"), "campaign_id")
    answers = t.prompt_response.join(owners, "survey_response_id", "inner").dropDuplicates(["id"])
    photos = campaign_photos(t, ids)
    parts = [
        ("campaign", campaigns.withColumn("campaign_id", F.col("id")), "campaign"),
        ("survey_response", responses, "survey_response"),
        ("prompt_response", answers, "prompt_response"),
        ("url_based_resource", photos, "url_based_resource"),
    ]
    out = None
    for dump, df, schema_name in parts:
        lines = df.select(
            F.col("campaign_id"),
            F.lit(dump).alias("dump"),
            F.col("id").alias("record_id"),
            _line_of(df, schema_name).alias("line"),
        )
        out = lines if out is None else out.unionByName(lines)
    return out


def _line_of(df: DataFrame, schema_name: str) -> Column:
    fields = SCHEMAS[schema_name].fields
    return F.concat_ws("\t", *[dumps.dump_field(F.col(f.name), f.dataType) for f in fields])


def write_dump_lines(lines: DataFrame, path: str, max_records_per_file: int) -> None:
    """Write the dump lines of tables as text, one folder per ``table_name`` with part files of bounded length."""
    writer = lines.select("table_name", F.col("line").alias("value")).write.mode("errorifexists").partitionBy("table_name")
    writer.option("maxRecordsPerFile", max_records_per_file).text(path)


def high_water_marks(t: Tables) -> dict[str, int]:
    """mark = floor(max(id) / 2) for the four marked tables (0 for an empty table), as numbers.

    Marks are parameters of a recovery (normally typed in by an operator); as literals they reach the Parquet scan,
    so ``id > mark`` skips whole row groups of the large tables. Computing them takes one aggregate over four
    columns and brings four numbers to the driver.
    """
    marks = {}
    for name in MARKED_TABLES:
        row = t.table(name).agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()
        marks[name] = int(row["m"]) // 2
    return marks


def incremental_rows(t: Tables, marks: dict[str, int], name: str) -> DataFrame:
    """Rows of ``name`` past the marks: own id for marked tables, the parent id for child tables."""
    table, key = (name, "id") if name in MARKED_TABLES else PARENT_OF[name]
    df = t.table(name).filter(F.col(key) > F.lit(marks[table]))
    return distinct_by_id(df) if name in ("survey_response", "prompt_response") else df


def incremental_dump_lines(t: Tables, marks: dict[str, int], tables: Sequence[str] = RECOVERY_TABLES) -> DataFrame:
    """(table_name, record_id, line) for every row of the recovery tables past the marks."""
    out = None
    for name in tables:
        rows = incremental_rows(t, marks, name)
        lines = rows.select(F.lit(name).alias("table_name"), F.col("id").alias("record_id"), _line_of(rows, name).alias("line"))
        out = lines if out is None else out.unionByName(lines)
    return out


# -- probes and counts -----------------------------------------------------------------------------------------------

PROBES = (
    ("response", "survey_response", "upload_timestamp", 10, True),
    ("resource", "url_based_resource", "audit_timestamp", 20, False),
    ("observer", "observer_stream_data", "last_modified_timestamp", 50, False),
)


def recovery_probe(t: Tables, marks: dict[str, int]) -> DataFrame:
    """First rows past each candidate mark: newest 10 responses, oldest 20 resources, oldest 50 observer rows (by
    id; repeated response ids once)."""
    out = None
    for probe, name, ts, k, newest in PROBES:
        rows = _distinct_rows(t, name).select("id", F.col(ts).alias("ts"))
        top = first_rows_after(rows, "id", marks[name], k, descending=newest).select(
            F.lit(probe).alias("probe"), "ord", F.col("id").alias("record_id"), "ts"
        )
        out = top if out is None else out.unionByName(top)
    return out


def audit_tail_counts(t: Tables, since: str, last_id: int | None = None) -> DataFrame:
    """Audit rows after ``since`` and child rows past ``last_id`` -- by default (smallest such audit id) - 1, or 0
    when there is none -- as (table_name, min_id, n)."""
    recent = rows_after(t.audit.select("id", "db_timestamp"), "db_timestamp", since)
    audit_row = recent.agg(F.min("id").alias("min_id"), F.count(F.lit(1)).alias("n")).select(
        F.lit("audit").alias("table_name"), "min_id", "n"
    )
    if last_id is None:
        last = recent.agg(F.coalesce(F.min("id") - 1, F.lit(0)).alias("_last"))
    else:
        last = t.audit.sparkSession.range(1).select(F.lit(last_id).cast("long").alias("_last"))
    out = audit_row
    for child in ("audit_parameter", "audit_extra"):
        rows = attach_one_row(t.table(child).select("id", "audit_id"), last).filter(
            F.col("audit_id") > F.col("_last")
        )
        out = out.unionByName(
            rows.agg(F.min("id").alias("min_id"), F.count(F.lit(1)).alias("n")).select(
                F.lit(child).alias("table_name"), "min_id", "n"
            )
        )
    return out


def restore_offsets(t: Tables, last_ids: dict[str, int]) -> DataFrame:
    """(table_name, offset = max(id) - last backed-up id); an empty table has max 0; offsets may be negative."""
    out = None
    for name, last in last_ids.items():
        one = t.table(name).agg(
            (F.coalesce(F.max("id"), F.lit(0)) - F.lit(last)).cast("long").alias("offset")
        ).select(F.lit(name).alias("table_name"), "offset")
        out = one if out is None else out.unionByName(one)
    return out


# -- restores --------------------------------------------------------------------------------------------------------


def _max_id(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias(alias))


def shift_block(dumped: DataFrame, target: DataFrame) -> DataFrame:
    """Dumped rows with ``new_id`` placed right after the target's maximum id, keeping their order and gaps."""
    bounds = attach_one_row(_max_id(target, "_target_max"), dumped.agg(F.min("id").alias("_dump_min")))
    return attach_one_row(dumped, bounds).withColumn(
        "new_id", F.col("id") - F.col("_dump_min") + 1 + F.col("_target_max")
    ).drop("_target_max", "_dump_min")


def shift_by_offset(dumped: DataFrame, target: DataFrame, mark: int | Column) -> DataFrame:
    """Dumped parent rows with ``new_id = id + offset``, offset = max(target id) - mark."""
    off = _max_id(target, "_tmax").select((F.col("_tmax") - F.lit(mark)).alias("_offset"))
    return attach_one_row(dumped, off).withColumn("new_id", F.col("id") + F.col("_offset"))


def restore_family(
    targets: dict[str, DataFrame], dumped: dict[str, DataFrame], parent: str, mark: int, children: dict[str, str],
    fresh: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Appended rows per table for one parent table, its children (name -> foreign key) and independent tables
    that only need fresh ids. Each frame keeps the dumped columns plus new_id (and parent_id for children)."""
    out = {}
    parents = shift_by_offset(dumped[parent], targets[parent], mark)
    out[parent] = parents.drop("_offset")
    offset = _max_id(targets[parent], "_tmax").select((F.col("_tmax") - F.lit(mark)).alias("_offset"))
    for child, fk in children.items():
        moved = shift_block(dumped[child], targets[child])
        out[child] = attach_one_row(moved, offset).withColumn("parent_id", F.col(fk) + F.col("_offset")).drop(
            "_offset"
        )
    for name in fresh:
        out[name] = shift_block(dumped[name], targets[name])
    return out


def restore_report(appended: dict[str, DataFrame], parent: str) -> DataFrame:
    """(table_name, old_id, new_id, parent_id) rows describing an append."""
    out = None
    for name, df in appended.items():
        parent_id = F.col("parent_id") if "parent_id" in df.columns else F.lit(None).cast("long")
        rows = df.select(F.lit(name).alias("table_name"), F.col("id").alias("old_id"), "new_id", parent_id.alias("parent_id"))
        out = rows if out is None else out.unionByName(rows)
    return out


def as_table_rows(appended: DataFrame, name: str, fk: str | None = None) -> DataFrame:
    """Appended rows in the table's own layout: new ids, and shifted foreign key for children."""
    cols = []
    for c in SCHEMAS[name].names:
        if c == "id":
            cols.append(F.col("new_id").alias("id"))
        elif fk is not None and c == fk:
            cols.append(F.col("parent_id").alias(c))
        else:
            cols.append(F.col(c))
    return appended.select(*cols)


# -- entry points taking (spark, root) -------------------------------------------------------------------------------

CHOSEN_CAMPAIGNS = (1, 2, 3)
CAMPAIGN_DUMPS = ("campaign", "survey_response", "prompt_response", "url_based_resource")


def campaign_answers_job(spark: SparkSession, root: str) -> DataFrame:
    """Answers of campaigns 1, 2 and 3."""
    return campaign_answers(Tables(spark, root), CHOSEN_CAMPAIGNS)


def campaign_photos_job(spark: SparkSession, root: str) -> DataFrame:
    """Photo resources of campaigns 1, 2 and 3 (one row per reaching answer)."""
    return campaign_photos(Tables(spark, root), CHOSEN_CAMPAIGNS).select(*SCHEMAS["url_based_resource"].names)


def campaign_dump(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Dump campaigns 1-3 as text and return the written lines.

    Each campaign has four files '<id>.<dump>.txt': its row, responses, answers and photo resources, empty ones too."""
    lines = campaign_dump_lines(Tables(spark, root), CHOSEN_CAMPAIGNS)
    folder = work_folder(spark, "campaign_dump", out)
    table = write_table(lines, f"{folder}/lines")
    name = lambda: F.concat_ws(".", "campaign_id", "dump", F.lit("txt")).alias("file")
    every = spark.createDataFrame([(i, dump) for i in CHOSEN_CAMPAIGNS for dump in CAMPAIGN_DUMPS], "campaign_id long, dump string")
    files = table.select(name(), "record_id", "line").unionByName(every.select(name()), allowMissingColumns=True)
    write_table(write_texts(files, f"{folder}/dumps", "record_id", "line"), f"{folder}/files")
    return table


def incremental_recovery_dump(spark: SparkSession, root: str, out: str | None = None, max_records_per_file: int = dumps.DEFAULT_MAX_RECORDS_PER_FILE) -> DataFrame:
    """Dump the seven recovery tables past marks floor(max id / 2), one folder per table, bounded part files."""
    t = Tables(spark, root)
    lines = incremental_dump_lines(t, high_water_marks(t))
    folder = work_folder(spark, "incremental_recovery_dump", out)
    table = write_table(lines, f"{folder}/lines")
    write_dump_lines(table, f"{folder}/dumps", max_records_per_file)
    return table


def dump_write_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """audit_extra as dump text part files; returns (record_id, line)."""
    t = Tables(spark, root)
    src = t.audit_extra
    folder = work_folder(spark, "dump_write", out)
    dumps.dump_write(src, f"{folder}/audit_extra")
    return dumps.dump_lines(src)


def rows_after_job(spark: SparkSession, root: str, cutoff: str = "2015-01-01 00:00:00") -> DataFrame:
    """Responses uploaded strictly after ``cutoff``, once per id."""
    t = Tables(spark, root)
    return rows_after(t.survey_response.select("id", "upload_timestamp", "campaign_id"), "upload_timestamp", cutoff).dropDuplicates(["id"])


def recovery_probe_job(spark: SparkSession, root: str) -> DataFrame:
    """First rows past marks floor(max id / 2)."""
    t = Tables(spark, root)
    return recovery_probe(t, high_water_marks(t))


def audit_tail_counts_job(spark: SparkSession, root: str, since: str = "2015-03-01 00:00:00") -> DataFrame:
    """Audit and child rows past ``since``."""
    return audit_tail_counts(Tables(spark, root), since)


def restore_offsets_job(spark: SparkSession, root: str) -> DataFrame:
    """Id offsets against last backed-up ids of 1000."""
    return restore_offsets(
        Tables(spark, root), {"survey_response": 1000, "audit": 1000, "observer_stream_data": 1000}
    )


def restore_responses(targets: dict[str, DataFrame], dumped: dict[str, DataFrame], mark: int) -> dict[str, DataFrame]:
    """Responses shifted by offset = max(target id) - mark; answers follow their response and get fresh ids;
    resources get fresh ids."""
    return restore_family(
        targets, dumped, "survey_response", mark, {"prompt_response": "survey_response_id"}, fresh=("url_based_resource",)
    )


def restore_audit(targets: dict[str, DataFrame], dumped: dict[str, DataFrame], mark: int) -> dict[str, DataFrame]:
    """Audit rows shifted by one offset; both child tables shift audit_id alike and get fresh ids."""
    return restore_family(targets, dumped, "audit", mark, {"audit_parameter": "audit_id", "audit_extra": "audit_id"})


def restore_observer(targets: dict[str, DataFrame], dumped: dict[str, DataFrame], mark: int) -> DataFrame:
    """Observer rows with id + offset, all other columns unchanged."""
    moved = shift_by_offset(dumped["observer_stream_data"], targets["observer_stream_data"], mark)
    return as_table_rows(moved, "observer_stream_data")


FOREIGN_KEYS = {"prompt_response": "survey_response_id", "audit_parameter": "audit_id", "audit_extra": "audit_id"}


def _write_versions(targets: dict[str, DataFrame], appended: dict[str, DataFrame], folder: str) -> None:
    """Write a new version of each appended table, its target's rows and the appended ones, as ``<folder>/<table>``."""
    for name, rows in appended.items():
        write_table(targets[name].unionByName(as_table_rows(rows, name, FOREIGN_KEYS.get(name))), f"{folder}/{name}")


def append_restored(targets: dict[str, DataFrame], appended: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """New versions of the appended tables under ``out``, which appear together or not at all; a rerun keeps them."""
    spark = next(iter(targets.values())).sparkSession
    publish(spark, out, lambda folder: _write_versions(targets, appended, folder))
    return {name: spark.read.schema(SCHEMAS[name]).parquet(f"{out}/{name}") for name in appended}


def appended_ids(targets: dict[str, DataFrame], appended: dict[str, DataFrame]) -> list[tuple[str, int, int]]:
    """(table, rows added, greatest id afterwards) per table. Appended ids must be distinct and above the target's."""
    out = []
    for name in RECOVERY_TABLES:
        ids = appended[name].groupBy("new_id").count()
        new = ids.agg(F.sum("count").alias("rows"), F.max("count").alias("copies"), F.min("new_id").alias("least"), F.max("new_id").alias("most"))
        row = attach_one_row(new, _max_id(targets[name], "before")).first()
        if row.rows and (row.copies > 1 or row.least <= row.before):
            raise ValueError(f"appended ids collide in {name}")
        out.append((name, row.rows or 0, max(row.most or 0, row.before)))
    return out


def read_dump_folders(spark: SparkSession, folder: str, tables: Sequence[str] = RECOVERY_TABLES) -> dict[str, DataFrame]:
    """Typed rows of each table's dump folder ``<folder>/table_name=<name>``; a table without one had no rows."""

    def rows(name: str) -> DataFrame:
        path = f"{folder}/table_name={name}"
        return dumps.dump_read(spark, path, SCHEMAS[name]) if path_exists(spark, path) else spark.createDataFrame([], SCHEMAS[name])

    return {name: rows(name) for name in tables}


def parsed_dump_folders(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """``read_dump_folders`` written as tables, so that each dump is parsed once and later steps read only some columns."""
    parsed = work_folder(spark, "parsed_dumps")
    for name, rows in read_dump_folders(spark, folder).items():
        rows.write.parquet(f"{parsed}/{name}")
    return {name: spark.read.schema(SCHEMAS[name]).parquet(f"{parsed}/{name}") for name in RECOVERY_TABLES}


def recovery_restore(
    spark: SparkSession, target_root: str, dump_folder: str, marks: dict[str, int], out: str
) -> DataFrame:
    """Append every dumped table to the target, as new versions of all tables under ``out``.

    ``marks`` holds the last backed-up ids of survey_response, audit and observer_stream_data. Ids are checked before
    anything is written. The versions are published together with ``summary`` and with ``orphans``, the appended children
    without a parent; a run that was stopped leaves none of them, and a rerun after a finished one appends nothing twice.
    Returns the summary (table_name, rows_added, max_id_after)."""
    summary = f"{out}/summary"
    if path_exists(spark, out):
        return spark.read.parquet(summary)
    t = Tables(spark, target_root)
    targets = {name: _distinct_rows(t, name) for name in RECOVERY_TABLES}
    dumped = parsed_dump_folders(spark, dump_folder)
    appended: dict[str, DataFrame] = {}
    appended.update(restore_responses(targets, dumped, marks["survey_response"]))
    appended.update(restore_audit(targets, dumped, marks["audit"]))
    appended["observer_stream_data"] = shift_by_offset(
        dumped["observer_stream_data"], targets["observer_stream_data"], marks["observer_stream_data"]
    ).drop("_offset")
    added = appended_ids({name: t.table(name) for name in RECOVERY_TABLES}, appended)

    def lost(child: str) -> DataFrame:
        parents = appended[PARENT_OF[child][0]].select(F.col("new_id").alias("parent_id"))
        orphans = appended[child].join(parents, "parent_id", "left_anti")
        return orphans.select(F.lit(child).alias("table_name"), "new_id", "parent_id")

    def write(folder: str) -> None:
        _write_versions(targets, appended, folder)
        write_table(reduce(DataFrame.unionByName, map(lost, PARENT_OF)), f"{folder}/orphans")
        rows = spark.createDataFrame(added, "table_name string, rows_added long, max_id_after long")
        write_table(rows, f"{folder}/summary")

    publish(spark, out, write)
    return spark.read.parquet(summary)
