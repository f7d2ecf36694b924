"""Jobs that stream writer feeds into tables.

Each job checks the writer's settings, reads its feed as a stream with an explicit schema,
sets null-key rows aside, and appends micro-batches to a fresh table under the session's
checkpoint folder, then returns the table (or a count of it) read back.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import KEY, OFFSET, PARTITION, TABLE_NAME
from tidelog.session import new_work_dir
from tidelog.sources.catalog import MAX_FILE_AGE, LakeTable
from tidelog.sources.store import FEED_SCHEMA, Store
from tidelog.streaming.buffer import start_buffered_writer
from tidelog.streaming.fanout import start_writers
from tidelog.streaming.sink import start_writer
from tidelog.table.writer import ARRIVAL_ORDER, WriterConfig, fresh_table, load_writer, valid_writers


FEED_PAYLOAD = ["event_time", "source", "kind", "amount", "attrs", "tags", "origin"]


def feed_stream(spark: SparkSession, path: str, writer_id: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A writer's feed rows as a stream: every file landing under ``path``, this writer's rows."""
    return every_feed(spark, path, max_files_per_trigger).where(F.col("writer_id") == F.lit(writer_id))


def every_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """All writers' rows as a stream: every file landing under ``path``."""
    reader = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def run_writer(
    spark: SparkSession,
    cfg: WriterConfig,
    feed: DataFrame,
    table: LakeTable,
    work: str,
    on_batch_written=None,
    live: bool = False,
):
    """Start one writer's streaming append with its own checkpoint and quarantine folder."""
    return start_writer(
        feed,
        table,
        f"{work}/checkpoint-{cfg.writer_id}",
        writer_id=cfg.writer_id,
        columns=list(cfg.insert_columns),
        order_by=ARRIVAL_ORDER,
        count=cfg.count,
        interval_ms=cfg.interval_ms,
        quarantine_dir=f"{work}/quarantine-{cfg.writer_id}",
        on_batch_written=on_batch_written,
        live=live,
    )


def table_rows(spark: SparkSession, table: LakeTable) -> DataFrame:
    return table.read(spark).select(PARTITION, OFFSET, KEY, *table.spec.columns)


def run_all_writers(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Run every writer over its feed in one job and return all tables' rows.

    Writers that fail their checks write nothing and stop no other. Rows with a null key are set aside.
    Called again with the same ``state_dir``, the job writes only rows that landed since.
    ``streaming.fanout.read_counts`` tells what became of each writer's rows.
    """
    store = Store(folder)
    state_dir = state_dir or new_work_dir(spark, "all-writers")
    writers = valid_writers(spark, store)
    tables = {
        name: fresh_table(spark, store, name, f"{state_dir}/tables/{name}")
        for name in sorted({w.target_table for w in writers})
    }
    start_writers(every_feed(spark, store.path("ingest_feed")), writers, tables, state_dir).awaitTermination()
    payload = FEED_PAYLOAD
    filled = None
    for table in tables.values():
        rows = table.read(spark)
        types = spark.createDataFrame([], FEED_SCHEMA).schema
        missing = [F.lit(None).cast(types[c].dataType).alias(c) for c in payload if c not in rows.columns]
        rows = rows.select("*", *missing).select(TABLE_NAME, PARTITION, OFFSET, KEY, *payload)
        filled = rows if filled is None else filled.unionByName(rows)
    return filled


def feed_to_lake_ingest(spark: SparkSession, folder: str, writer_id: str = "w_meter_main") -> DataFrame:
    """Run a writer end to end: check it, stream its feed, quarantine null keys, append.

    Every accepted row (duplicates and redeliveries included) is written once, routed by
    key, numbered in arrival order, in files of at most the writer's flush count; progress
    is committed after each write. An invalid writer raises before anything is written.
    """
    store = Store(folder)
    cfg = load_writer(spark, store, writer_id)
    work = new_work_dir(spark, f"ingest-{writer_id}")
    table = fresh_table(spark, store, cfg.target_table, f"{work}/table")
    query = run_writer(spark, cfg, feed_stream(spark, store.path("ingest_feed"), writer_id), table, work)
    query.awaitTermination()
    return table_rows(spark, table)


ALERTS_ACCEPTED_COUNTS_SQL = """
SELECT 'w_alerts' AS writer_id, count(*) AS n_accepted, count(*) AS n_written
FROM ingest_feed WHERE writer_id = 'w_alerts' AND rec_key IS NOT NULL
"""


def final_flush_on_stop(spark: SparkSession, folder: str, writer_id: str = "w_alerts") -> DataFrame:
    """A bounded writer run writes its partly filled buffers when the input ends.

    Returns the writer's accepted row count and the rows in the table afterwards.
    """
    store = Store(folder)
    cfg = load_writer(spark, store, writer_id)
    work = new_work_dir(spark, f"final-flush-{writer_id}")
    table = fresh_table(spark, store, cfg.target_table, f"{work}/table")
    query = run_writer(spark, cfg, feed_stream(spark, store.path("ingest_feed"), writer_id), table, work)
    query.awaitTermination()
    n_accepted = store.feed(spark, writer_id).where(F.col("rec_key").isNotNull()).count()
    n_written = table.read(spark, columns=[]).count()
    return spark.createDataFrame(
        [(writer_id, n_accepted, n_written)], "writer_id string, n_accepted bigint, n_written bigint"
    )


def concurrent_writers_one_table(
    spark: SparkSession,
    folder: str,
    writer_ids: tuple[str, str] = ("w_meter_main", "w_meter_edge"),
) -> DataFrame:
    """Two writers stream into one table at the same time.

    Appends take the table's writer lock to pick offsets and commit, so every row lands
    once and each partition's offsets stay unique and dense; each writer's rows keep its
    own arrival order.
    """
    store = Store(folder)
    cfgs = [load_writer(spark, store, w) for w in writer_ids]
    targets = {c.target_table for c in cfgs}
    if len(targets) != 1:
        raise ValueError(f"writers {writer_ids} do not share one target table")
    work = new_work_dir(spark, "concurrent-writers")
    table = fresh_table(spark, store, targets.pop(), f"{work}/table")
    queries = [
        run_writer(spark, c, feed_stream(spark, store.path("ingest_feed"), c.writer_id), table, work)
        for c in cfgs
    ]
    for q in queries:
        q.awaitTermination()
    return table_rows(spark, table)


def live_flush_wall_clock(
    spark: SparkSession, folder: str, writer_id: str = "w_cart", trigger_ms: int = 1000
) -> DataFrame:
    """Buffer a writer's live feed per partition; flush at its count or on its timer.

    The feed is read as a stream; null-key rows go to a quarantine folder by a companion
    query. The run stops once every accepted row is in the table. Returns one row per
    flush: partition, flush number, the rule that fired (count or time), rows and the
    receive numbers it spans.
    """
    store = Store(folder)
    cfg = load_writer(spark, store, writer_id)
    work = new_work_dir(spark, f"live-flush-{writer_id}")
    table = fresh_table(spark, store, cfg.target_table, f"{work}/table")
    path = store.path("ingest_feed")
    rejected = (
        feed_stream(spark, path, writer_id).where(F.col("rec_key").isNull())
        .writeStream.option("checkpointLocation", f"{work}/checkpoint-quarantine")
        .trigger(availableNow=True).format("parquet").start(f"{work}/quarantine")
    )
    expected = store.feed(spark, writer_id).where(F.col("rec_key").isNotNull()).count()
    query = start_buffered_writer(
        feed_stream(spark, path, writer_id).where(F.col("rec_key").isNotNull()),
        table,
        f"{work}/checkpoint",
        writer_id=writer_id,
        columns=list(cfg.insert_columns),
        count=cfg.count,
        interval_ms=cfg.interval_ms,
        report_dir=f"{work}/flushes",
        trigger_ms=trigger_ms,
    )
    patience = 5 * cfg.interval_ms / 1000 + 120
    written, deadline = -1, 0.0
    try:
        while (now_written := table.read(spark, columns=[]).count()) < expected:
            if query.exception() is not None:
                raise query.exception()
            # However long the feed takes, only a writer that has nothing to do is given up.
            if now_written > written or query.status["isTriggerActive"]:
                written, deadline = now_written, time.monotonic() + patience
            if time.monotonic() > deadline:
                raise TimeoutError(f"live writer {writer_id} stopped flushing with rows left")
            time.sleep(trigger_ms / 1000)
    finally:
        query.stop()
        rejected.awaitTermination()
    flushes = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/flushes")
    return flushes.groupBy(PARTITION, "flush_no", "reason").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("recv_seq").alias("first_recv_seq"),
        F.max("recv_seq").alias("last_recv_seq"),
    )
