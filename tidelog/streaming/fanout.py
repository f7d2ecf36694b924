"""One stream that feeds many writers: each micro-batch goes to all their tables.

Every writer's rows of a micro-batch are one append, named by writer and micro-batch. If the job stops
between two tables, Spark hands the micro-batch over again; appends that exist are passed over and the
others made up for, so no row is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.sources.catalog import LakeTable
from tidelog.streaming.deliver import run_name, write_batch_once
from tidelog.streaming.sink import set_aside, writer_key
from tidelog.table.append import append
from tidelog.table.writer import ARRIVAL_ORDER, WriterConfig, as_records, split_null_keys

TABLES_AT_ONCE = 4


def writer_counts(rows: DataFrame, writers: Sequence[WriterConfig]) -> DataFrame:
    """Received, rejected (null key) and written rows of each writer; writers without settings write nothing."""
    valid = F.col("writer_id").isin([w.writer_id for w in writers])
    return rows.groupBy("writer_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(valid & F.col("rec_key").isNull(), 1)).alias("rejected"),
        F.count(F.when(valid & F.col("rec_key").isNotNull(), 1)).alias("written"),
    )


def start_writers(
    feed: DataFrame, writers: Sequence[WriterConfig], tables: dict[str, LakeTable], folder: str, live: bool = False
) -> StreamingQuery:
    """Write ``feed`` (rows of many writers) into ``tables``, one for each target table's name.

    Rows of writers not in ``writers`` are only counted. Each writer fills its own columns in files of at
    most its own row count. Under ``folder`` are the checkpoint, the rejected rows and the counts of each
    micro-batch (see ``read_counts``). A bounded run stops when all is written; a live one takes new rows
    as often as the most impatient writer asks for.
    """
    checkpoint = f"{folder}/checkpoint"
    run = run_name(checkpoint)

    def fill(table: LakeTable, own: list[WriterConfig], rows: DataFrame, batch_id: int) -> None:
        for writer in own:
            append(
                as_records(rows.where(F.col("writer_id") == writer.writer_id)), table,
                writer_id=writer_key(writer.writer_id, checkpoint), batch_id=batch_id, order_by=ARRIVAL_ORDER,
                columns=list(writer.insert_columns), rows_per_file=writer.count,
            )

    def handle(rows: DataFrame, batch_id: int) -> None:
        rows.persist()
        try:
            accepted, rejected = split_null_keys(rows.where(F.col("writer_id").isin([w.writer_id for w in writers])))
            set_aside(rejected, f"{folder}/quarantine", run, batch_id)
            with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
                jobs = [
                    pool.submit(fill, table, [w for w in writers if w.target_table == name], accepted, batch_id)
                    for name, table in tables.items()
                ]
                for job in jobs:
                    job.result()
            write_batch_once(writer_counts(rows, writers), f"{folder}/counts", batch_id, ordered=False, tasks=1, run=run)
        finally:
            rows.unpersist()

    stream = feed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if live:
        return stream.trigger(processingTime=f"{min(w.interval_ms for w in writers)} milliseconds").start()
    return stream.trigger(availableNow=True).start()


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows received, rejected and written per writer, over all micro-batches so far."""
    counts = spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/counts")
    return counts.groupBy("writer_id").agg(*[F.sum(c).alias(c) for c in ("received", "rejected", "written")])
