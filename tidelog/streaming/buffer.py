"""A live write buffer per partition that flushes at ``count`` rows or on a timer.

Spark has no count trigger, so this buffer is a stateful operator
(``transformWithStateInPandas``) keyed by log partition. Rows are added to the partition's
buffer in arrival order; whenever it holds ``count`` rows those rows are emitted as one
flush. A processing-time timer per partition, aligned to the epoch and repeating every
``interval_ms``, emits whatever the buffer holds when it fires; a count flush does not move
the timer, and a timer that finds the buffer empty emits nothing and is not re-armed until
rows arrive again. Timers fire at micro-batch boundaries, so the trigger interval bounds
how late a timer flush can be.

Each emitted row carries its flush number (per partition) and the rule that flushed it;
a ``foreachBatch`` sink then appends the emitted rows to the table, flush by flush.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidelog.fs import HadoopFS
from tidelog.functions import KEY, PARTITION, epoch_micros
from tidelog.operators.batching import check_flush_settings
from tidelog.sources.catalog import LakeTable
from tidelog.streaming.sink import writer_key
from tidelog.table.append import append, ranges_for, route

BUFFERED_SCHEMA = "arrival_us long, recv_seq long, row_json string"
FLUSH_SCHEMA = (
    f"{PARTITION} int, flush_no long, reason string, arrival_us long, recv_seq long, row_json string"
)
# Buffered rows are JSON text; without these formats it would cut times to milliseconds.
EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class CountOrTimerBuffer(StatefulProcessor):
    """Per-partition buffer state: the rows, the next flush number and the armed timer."""

    def __init__(self, count: int, interval_ms: int):
        check_flush_settings(count=count, interval_ms=interval_ms)
        self.count = int(count)
        self.interval_ms = int(interval_ms)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", BUFFERED_SCHEMA)
        self.flushes = handle.getValueState("flushes", "n long")
        self.timer = handle.getValueState("timer", "at long")

    def _next_flush_no(self) -> int:
        current = self.flushes.get()
        n = 0 if current is None else int(current[0])
        self.flushes.update((n + 1,))
        return n

    def _emit(self, partition: int, rows: list[tuple], reason: str) -> pd.DataFrame:
        flush_no = self._next_flush_no()
        return pd.DataFrame(
            {
                PARTITION: [partition] * len(rows),
                "flush_no": [flush_no] * len(rows),
                "reason": [reason] * len(rows),
                "arrival_us": [r[0] for r in rows],
                "recv_seq": [r[1] for r in rows],
                "row_json": [r[2] for r in rows],
            }
        )

    def _arm(self, now_ms: int) -> None:
        if self.timer.get() is None:
            at = (now_ms // self.interval_ms + 1) * self.interval_ms
            self.handle.registerTimer(at)
            self.timer.update((at,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        partition = int(key[0])
        incoming = pd.concat(list(rows), ignore_index=True).sort_values(["arrival_us", "recv_seq"])
        buffered = list(self.buffer.get()) if self.buffer.exists() else []
        buffered += list(incoming[["arrival_us", "recv_seq", "row_json"]].itertuples(index=False, name=None))
        while len(buffered) >= self.count:
            yield self._emit(partition, buffered[: self.count], "count")
            buffered = buffered[self.count :]
        if buffered:
            self.buffer.put(buffered)
            self._arm(timerValues.getCurrentProcessingTimeInMs())
        else:
            self.buffer.clear()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        partition = int(key[0])
        self.timer.clear()
        buffered = list(self.buffer.get()) if self.buffer.exists() else []
        if buffered:
            self.buffer.clear()
            yield self._emit(partition, buffered, "time")

    def close(self) -> None:
        pass


def start_buffered_writer(
    stream_df: DataFrame,
    table: LakeTable,
    checkpoint: str,
    writer_id: str,
    columns: list[str],
    count: int,
    interval_ms: int,
    report_dir: str,
    trigger_ms: int = 1000,
    key_col: str = "rec_key",
) -> StreamingQuery:
    """Buffer a live stream per partition and append each flush to ``table``.

    Rows with a null key must be removed before (see ``tidelog.table.writer``). Each
    micro-batch's flushes are appended as one commit, in (flush, arrival) order, and a row
    per flushed record (partition, flush number, reason) goes to ``report_dir``.
    """
    spark = stream_df.sparkSession
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    previous_provider = spark.conf.get(provider_key, None)
    payload = [c for c in columns]
    schema = stream_df.select(F.col(key_col).alias("log_key"), *payload).schema
    buffered = route(stream_df.withColumn(KEY, F.col(key_col)), table).select(
        PARTITION,
        epoch_micros("arrival_ts").alias("arrival_us"),
        F.col("recv_seq").cast("long"),
        F.to_json(F.struct(F.col(key_col).alias("log_key"), *payload), EXACT_TIMES).alias("row_json"),
    )
    flushed = buffered.groupBy(PARTITION).transformWithStateInPandas(
        statefulProcessor=CountOrTimerBuffer(count, interval_ms),
        outputStructType=FLUSH_SCHEMA,
        outputMode="Append",
        timeMode="ProcessingTime",
    )
    key = writer_key(writer_id, checkpoint)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if batch_df.isEmpty():
                return
            report = f"{report_dir.rstrip('/')}/batch-{batch_id:012d}"
            if not HadoopFS(spark).exists(report):
                batch_df.select(PARTITION, "flush_no", "reason", "recv_seq").write.parquet(report)
            rows = batch_df.select(
                "flush_no", "arrival_us", "recv_seq", F.from_json("row_json", schema, EXACT_TIMES).alias("r")
            ).select("flush_no", "arrival_us", "recv_seq", "r.*")
            append(rows, table, writer_id=key, batch_id=batch_id,
                   order_by=["flush_no", "arrival_us", "recv_seq"], columns=columns,
                   rows_per_file=count, num_ranges=ranges_for(batch_df.count(), spark))
        finally:
            batch_df.unpersist()

    # The state store is chosen when the query starts (and kept in its checkpoint), so the
    # session setting is only changed for the start.
    spark.conf.set(provider_key, STATE_STORE_PROVIDER)
    try:
        return (
            flushed.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=f"{int(trigger_ms)} milliseconds")
            .start()
        )
    finally:
        if previous_provider is None:
            spark.conf.unset(provider_key)
        else:
            spark.conf.set(provider_key, previous_provider)
