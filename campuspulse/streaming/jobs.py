"""Streaming jobs: account sync over snapshots, live class totals, continuous audit dumps and upload ingest.

Sources are file streams (Parquet or JSON files appearing in a folder); every query runs with a checkpoint and can be
driven with ``trigger(availableNow=True)`` from a scheduler, or continuously.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from campuspulse.plans.exports import read_surveys
from campuspulse.plans.output import write_once
from campuspulse.sources import dumps
from campuspulse.sources.schemas import SCHEMAS

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("seq", T.IntegerType()), T.StructField("username", T.StringType()), T.StructField("password", T.StringType())]
)


def _limit(files_per_batch: int | None) -> dict:
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def _run(query, available_now: bool):
    if available_now:
        query.awaitTermination()
    return query


# -- account sync ----------------------------------------------------------------------------------------------------


def _changed_accounts(key: tuple, snapshots: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes of one username over the snapshots of a batch; the state is the password hash seen last."""
    seen: dict[int, list[str]] = {}
    for rows in snapshots:
        for seq, password in zip(rows["seq"], rows["password"]):
            seen.setdefault(int(seq), []).extend([] if pd.isna(password) else [password])
    known, last = state.exists, state.get[0] if state.exists else None
    changes = []
    for seq in sorted(seen):
        # Accounts that share a username count as one, with the greatest hash.
        password = max(seen[seq], default=None)
        if not known or password != last:
            changes.append((seq, key[0], "changed" if known else "new"))
        known, last = True, password
    if changes:
        state.update((last,))
        yield pd.DataFrame(changes, columns=["seq", "username", "change"])


def account_sync_stream(
    spark: SparkSession, snapshots: str, out: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
):
    """Emit new and changed accounts from account snapshots (Parquet files of seq, username, password).

    The state holds the last password hash of each username, spread over the cluster by username. A batch writes only the
    states that it changes, and its changes go to ``<out>/changes``. The file sink commits each batch once, together with
    the state of the same batch in ``checkpoint``, so restarts neither lose nor repeat changes. Snapshots are compared in
    arrival order, and by ``seq`` within a batch.
    """
    stream = spark.readStream.schema(SNAPSHOT_SCHEMA).options(**_limit(files_per_batch)).parquet(snapshots)
    changes = stream.groupBy("username").applyInPandasWithState(
        _changed_accounts, "seq int, username string, change string", "password string", "append", GroupStateTimeout.NoTimeout
    )
    writer = changes.writeStream.format("parquet").option("path", f"{out}/changes").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), available_now)


def read_sync_changes(spark: SparkSession, out: str) -> DataFrame:
    """Every change the account sync stream has emitted (seq, username, change)."""
    return spark.read.parquet(f"{out}/changes").select("seq", "username", "change")


# -- class totals ----------------------------------------------------------------------------------------------------


def class_totals_stream(
    spark: SparkSession,
    responses: str,
    campaign_class: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
):
    """Keep per-class response totals current from a stream of response files (in upload order).

    A repeated id counts once, however late its copy arrives, and no response is dropped for lateness; the state holds
    one key per response, so use the RocksDB state store for large deployments. Totals are a streaming
    aggregate per class (state bounded by the class count); each batch publishes only the classes it changed
    (``read_class_totals`` gives the current totals).
    """
    links = campaign_class.select("campaign_id", "class_id").distinct()
    stream = (
        spark.readStream.schema(SCHEMAS["survey_response"])
        .options(**_limit(files_per_batch))
        .parquet(responses)
        .select("id", "campaign_id", "privacy_state_id", "upload_timestamp", "epoch_millis")
        .dropDuplicates(["id"])
    )
    totals = stream.join(links, "campaign_id", "inner").groupBy("class_id").agg(
        F.count_if(F.col("privacy_state_id") == 1).alias("shared"),
        F.count(F.lit(1)).alias("total"),
        F.max("upload_timestamp").alias("last_upload"),
        F.min("epoch_millis").alias("first_epoch_millis"),
        F.max("epoch_millis").alias("last_epoch_millis"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{out}/batch={batch_id}")

    writer = totals.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), available_now)


def read_class_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current totals: for each class the row of the latest batch that changed it. Each batch holds only the
    classes it changed (update mode), so the log grows with the changes, not with all classes per batch."""
    log = spark.read.parquet(f"{out}/batch=*")
    cols = ["shared", "total", "last_upload", "first_epoch_millis", "last_epoch_millis"]
    latest = log.groupBy("class_id").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("t"))
    return latest.select("class_id", *[F.col(f"t.{c}").alias(c) for c in cols])


# -- audit dumps -----------------------------------------------------------------------------------------------------

AUDIT_TABLES = ("audit", "audit_parameter", "audit_extra")


def audit_dump_stream(
    spark: SparkSession, sources: dict[str, str], out: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int | None = None,
):
    """Dump new audit rows and both child tables continuously, each to ``<out>/<table>`` as dump text. The file
    sink commits each batch through its metadata log, so every record is written exactly once across restarts;
    children may be written before their parent."""
    queries = []
    for name in AUDIT_TABLES:
        schema = SCHEMAS[name]
        stream = spark.readStream.schema(schema).options(**_limit(files_per_batch)).parquet(sources[name])
        lines = stream.select(dumps.dump_line(stream).alias("value"))
        writer = lines.writeStream.format("text").option("path", f"{out}/{name}").option(
            "checkpointLocation", f"{checkpoint}/{name}"
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def read_audit_dumps(spark: SparkSession, out: str) -> DataFrame:
    """(table_name, record_id) of every dumped record (reads only committed files)."""
    result = None
    for name in AUDIT_TABLES:
        rows = dumps.parse_dump_text(spark.read.text(f"{out}/{name}", wholetext=True), SCHEMAS[name])
        part = rows.select(F.lit(name).alias("table_name"), F.col("id").alias("record_id"))
        result = part if result is None else result.unionByName(part)
    return result


# -- upload ingest ---------------------------------------------------------------------------------------------------

PAYLOAD_FILE_SCHEMA = T.StructType([T.StructField("payload", T.StringType())])


def upload_ingest_stream(
    spark: SparkSession,
    payloads: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
):
    """Ingest upload payload files (JSON lines with a ``payload`` text column) into response and answer tables.

    A survey key seen before is dropped, exactly over the whole stream; its state holds one key per survey, so use the
    RocksDB state store for large deployments. Each batch is written under ``batch=<id>``
    once (a replay keeps the committed output), so restarts neither lose nor repeat rows. Payloads that cannot be read go
    to ``<out>/rejected`` in a stream of their own.
    """
    stream = spark.readStream.schema(PAYLOAD_FILE_SCHEMA).options(**_limit(files_per_batch)).json(payloads)
    parsed = read_surveys(stream)
    surveys = parsed.filter("_good").select(F.explode("_surveys").alias("s"))
    surveys = surveys.select(F.col("s.survey_key").alias("survey_key"), "s").dropDuplicates(["survey_key"])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_once(
            batch.select("survey_key", "s.survey_id", "s.time", "s.timezone", "s.location_status"),
            f"{out}/responses/batch={batch_id}",
        )
        write_once(
            batch.select("survey_key", F.explode("s.responses").alias("r")).select("survey_key", "r.prompt_id", "r.value"),
            f"{out}/answers/batch={batch_id}",
        )
        batch.unpersist()

    refused = parsed.filter("NOT _good").select("payload").writeStream.format("parquet")
    refused = refused.option("path", f"{out}/rejected").option("checkpointLocation", f"{checkpoint}/rejected")
    writer = surveys.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        refused, writer = refused.trigger(availableNow=True), writer.trigger(availableNow=True)
    _run(refused.start(), available_now)
    return _run(writer.start(), available_now)
