"""Writing a stream into a table: micro-batch by micro-batch, exactly once.

Each micro-batch is one table append identified by (writer, micro-batch id). Spark records
a micro-batch as done only after ``foreachBatch`` returns, so a failure between the write
and that record makes Spark hand the same micro-batch over again on restart; the append
then finds the batch already committed and writes nothing. The writer key combines the
writer id with the checkpoint folder, because micro-batch ids start again at 0 under a new
checkpoint.

Flushing: every written file holds at most ``count`` rows. A bounded run (the default,
``availableNow``) writes everything available, the partly filled tail included, and stops;
a live run fires every ``interval_ms`` milliseconds. A micro-batch with no rows writes
nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidelog.fs import HadoopFS
from tidelog.operators.batching import (
    DEFAULT_FLUSH_COUNT,
    DEFAULT_FLUSH_INTERVAL_MS,
    check_flush_settings,
)
from tidelog.sources.catalog import LakeTable
from tidelog.streaming.deliver import batch_folder, run_name
from tidelog.table.append import AppendError, AppendResult, append, ranges_for
from tidelog.table.writer import as_records, split_null_keys


def writer_key(writer_id: str, checkpoint: str) -> str:
    """A writer id that is stable across restarts of one checkpoint and new for a new one."""
    return f"{writer_id}.{run_name(checkpoint)}"


def set_aside(rejected: DataFrame, folder: str | None, run: str, batch_id: int) -> None:
    """Keep a micro-batch's rejected rows in ``folder``, once however often it is replayed.

    The rows appear with one rename, so a write that was cut short is simply done again.
    Without a folder, rejected rows are an error rather than a silent loss.
    """
    if folder is None:
        if not rejected.isEmpty():
            raise AppendError("rows with a null key need a quarantine_dir")
        return
    fs = HadoopFS(rejected.sparkSession)
    target = batch_folder(folder, batch_id, run)
    if fs.exists(target):
        return
    staging = f"{folder.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    rejected.write.parquet(staging)
    if not fs.rename(staging, target):
        raise AppendError(f"could not keep rejected rows in {target}")


def start_writer(
    stream_df: DataFrame,
    table: LakeTable,
    checkpoint: str,
    writer_id: str,
    columns: list[str] | None = None,
    order_by: list[str | Column] | None = None,
    count: int = DEFAULT_FLUSH_COUNT,
    interval_ms: int = DEFAULT_FLUSH_INTERVAL_MS,
    key_col: str = "rec_key",
    quarantine_dir: str | None = None,
    on_batch_written: Callable[[int, AppendResult], None] | None = None,
    live: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a streaming write of ``stream_df`` into ``table``.

    Rows with a null ``key_col`` go to ``quarantine_dir`` (required if they can occur) and
    never reach the table. ``on_batch_written`` runs after each micro-batch is committed to
    the table and before Spark records it as done.
    """
    check_flush_settings(count=count, interval_ms=interval_ms)
    listed = list(table.spec.columns) if columns is None else list(columns)
    unknown = [c for c in listed if c not in table.spec.columns]
    if unknown or not listed or len(set(listed)) != len(listed):
        raise AppendError(f"invalid insert columns {listed} for table {table.name}")
    key = writer_key(writer_id, checkpoint)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        # The micro-batch is read twice (quarantine and append); keep it cached meanwhile.
        # A lost cache block is recomputed from the same source files.
        batch_df.persist()
        try:
            accepted, rejected = split_null_keys(batch_df, key_col)
            set_aside(rejected, quarantine_dir, run_name(checkpoint), batch_id)
            result = append(
                as_records(accepted, key_col),
                table,
                writer_id=key,
                batch_id=batch_id,
                order_by=order_by,
                columns=listed,
                rows_per_file=count,
                num_ranges=ranges_for(accepted.count(), batch_df.sparkSession),
            )
        finally:
            batch_df.unpersist()
        if on_batch_written is not None:
            on_batch_written(batch_id, result)

    writer = stream_df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if live:
        writer = writer.trigger(processingTime=f"{int(interval_ms)} milliseconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()
