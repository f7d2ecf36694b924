"""tidelog: incremental, resumable reads and exactly-once batched writes over partitioned,
offset-addressed Parquet tables, on Spark's DataFrame and Structured Streaming APIs.

Main entry points:

- ``tidelog.sources.store.Store`` and ``tidelog.sources.catalog``: tables of a store.
- ``tidelog.sources.consumer.Consumer``: read after saved or given positions, by bounded
  polls, as a stream (optionally regrouped by key), or in paced micro-batches.
- ``tidelog.table.layout.create_table`` and ``tidelog.table.append.append``: table folders
  and idempotent appends that give rows dense offsets per partition.
- ``tidelog.streaming.sink.start_writer`` and ``tidelog.streaming.buffer``: streaming
  writes, exactly once, flushed by count and time.
- ``tidelog.operators``: numbering within groups, summaries, positions, flush batching.
- ``tidelog.plans``: packaged jobs, each a function of (spark, store folder).
"""
