"""Delivering a stream's micro-batches into a folder exactly once.

Each micro-batch is written to a staging folder and renamed to ``batch-<run>-<id>``, where
``run`` stands for the stream's checkpoint, so several streams can share a folder; a replayed
micro-batch (Spark re-runs the last one after a failure) finds its folder and writes
nothing. A callback then runs for the delivered folder, for example to save a consumer's
positions, so progress is recorded only after the output exists.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.fs import HadoopFS
from tidelog.functions import OFFSET, PARTITION


def run_name(checkpoint: str) -> str:
    """A short name for a checkpoint, the same on every restart.

    Micro-batch numbers start again at 0 under a new checkpoint, so they name a batch only
    together with it.
    """
    return hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:10]


def batch_folder(out_dir: str, batch_id: int, run: str) -> str:
    return f"{out_dir.rstrip('/')}/batch-{run}-{batch_id:012d}"


# Up to this many partitions, a delivered micro-batch's per-partition stats are observed
# while it is written; beyond it they are read back from the written files.
OBSERVED_PARTITION_LIMIT = 32


def partition_stats_exprs(partitions: list[int]) -> list:
    """Per-partition largest offset and row count, as global aggregates for ``observe``."""
    exprs = []
    for p in partitions:
        in_p = F.col(PARTITION) == F.lit(p)
        exprs.append(F.max(F.when(in_p, F.col(OFFSET))).alias(f"hi_{p}"))
        exprs.append(F.count(F.when(in_p, F.lit(1))).alias(f"n_{p}"))
    return exprs


def read_partition_stats(spark: SparkSession, folder: str) -> dict[int, tuple[int, int]]:
    """{partition: (largest offset, rows)} of a delivered folder, read from its files."""
    rows = (
        spark.read.parquet(folder)
        .groupBy(PARTITION)
        .agg(F.max(OFFSET).alias("hi"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    return {int(r[PARTITION]): (int(r["hi"]), int(r["n"])) for r in rows if r[PARTITION] is not None}


def write_batch_once(
    batch_df: DataFrame,
    out_dir: str,
    batch_id: int,
    ordered: bool = True,
    tasks: int | None = None,
    partitions: list[int] | None = None,
    order_cols: tuple[str, ...] = (PARTITION, OFFSET),
    run: str = "single",
) -> tuple[str, bool, dict[int, tuple[int, int]] | None]:
    """Write one micro-batch as ``batch-<run>-<id>`` unless it is already there.

    With ``ordered`` each written file lists its records in (log_partition, log_offset)
    order. ``tasks`` fixes the number of tasks that read and write the batch. With
    ``partitions`` (the table's partition numbers) the per-partition largest offset and row
    count are gathered during the write. Returns (folder, written now, stats or None).
    """
    spark = batch_df.sparkSession
    fs = HadoopFS(spark)
    target = batch_folder(out_dir, batch_id, run)
    if fs.exists(target):
        return target, False, None
    out = batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    observation = None
    if partitions is not None and len(partitions) <= OBSERVED_PARTITION_LIMIT:
        observation = Observation(f"delivered-{uuid.uuid4().hex}")
        out = out.observe(observation, *partition_stats_exprs(partitions))
    if tasks:
        out = out.coalesce(int(tasks))
    if ordered:
        # Sorting within each task keeps every written file in (partition, offset) order
        # without shuffling the stream.
        out = out.sortWithinPartitions(*order_cols)
    staging = f"{out_dir.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    out.write.parquet(staging)
    if not fs.rename(staging, target):
        fs.delete(staging)
        if not fs.exists(target):
            raise RuntimeError(f"could not deliver micro-batch {batch_id} to {target}")
        return target, False, None
    stats = None
    if observation is not None:
        got = observation.get
        stats = {p: (got[f"hi_{p}"], got[f"n_{p}"]) for p in partitions if got[f"n_{p}"]}
    return target, True, stats


def deliver_stream(
    stream_df: DataFrame,
    out_dir: str,
    checkpoint: str,
    after_batch: Callable[[str, int, dict | None], None] | None = None,
    ordered: bool = True,
    tasks: int | None = None,
    query_name: str | None = None,
    finished: int = -1,
    processing_time: str | None = None,
    partitions: list[int] | None = None,
    order_cols: tuple[str, ...] = (PARTITION, OFFSET),
) -> StreamingQuery:
    """Start a query that delivers every micro-batch of ``stream_df`` into ``out_dir``.

    ``after_batch(folder, batch_id, stats)`` runs once the micro-batch is in place; ``stats``
    is the per-partition (largest offset, rows) when ``partitions`` is given and the write
    happened now, else None.

    Without ``processing_time`` the query runs until everything available is delivered and
    then stops (``availableNow``); with it the query keeps following new data until stopped.
    Micro-batches up to ``finished`` were dealt with before and are passed over if Spark replays
    them.
    """

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= finished:
            return
        folder, _, stats = write_batch_once(
            batch_df, out_dir, batch_id, ordered=ordered, tasks=tasks, partitions=partitions,
            order_cols=order_cols, run=run_name(checkpoint),
        )
        if after_batch is not None:
            after_batch(folder, batch_id, stats)

    writer = stream_df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_delivered(spark: SparkSession, out_dir: str, schema=None) -> DataFrame:
    """Everything delivered into ``out_dir``, as a batch DataFrame."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(out_dir)
