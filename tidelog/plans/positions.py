"""Jobs about consumers: options, saved positions, start positions, backlog and polls.

Each job takes (spark, store folder) and returns a DataFrame. The SQL constants state the
same results over the store's tables and are used by the tests to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions import KEY, OFFSET, PARTITION
from tidelog.operators import positions as pos
from tidelog.operators import summary, validation
from tidelog.operators.joins import join_small
from tidelog.operators.numbering import number_within
from tidelog.sources.consumer import Consumer
from tidelog.sources.scan import check_read_count, poll, records_after
from tidelog.sources.store import Store
from tidelog.session import new_work_dir

CONSUMER_CHECK_SQL = """
SELECT consumer_id, n_partitions, problem IS NULL AS valid, problem
FROM (
  SELECT c.consumer_id, t.partition_count AS n_partitions,
         CASE WHEN t.table_name IS NULL THEN 'unknown_table'
              WHEN c.read_count IS NULL OR c.read_count < 1 THEN 'bad_read_count' END AS problem
  FROM consumers c LEFT JOIN lake_tables t ON t.table_name = c.table_name
)
"""


def validate_consumer_options(spark: SparkSession, folder: str) -> DataFrame:
    """Each consumer with its table's partition count and the first problem, if any."""
    store = Store(folder)
    return validation.check_consumers(store.read(spark, "consumers"), store.catalog(spark))


RESTORED_POSITIONS_SQL = """
SELECT consumer_id, CAST(split_part(state_entry, '_', 1) AS INTEGER) AS log_partition,
       arg_max(CAST(substr(state_entry, strpos(state_entry, '_') + 1) AS BIGINT), entry_seq) AS restored_offset
FROM source_checkpoints
WHERE regexp_full_match(state_entry, '-?[0-9]+_-?[0-9]+')
GROUP BY ALL
"""


def restore_positions_from_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each consumer's restored position per saved partition: the last saved entry wins."""
    return pos.restore_positions(Store(folder).read(spark, "source_checkpoints"))


START_POSITIONS_SQL = f"""
WITH parts AS (
  SELECT c.consumer_id, CAST(unnest(range(t.partition_count)) AS INTEGER) AS log_partition
  FROM consumers c JOIN lake_tables t ON t.table_name = c.table_name
), restored AS ({RESTORED_POSITIONS_SQL})
SELECT p.consumer_id, p.log_partition,
       coalesce(r.restored_offset, s.start_offset, -1) AS start_offset,
       CASE WHEN r.restored_offset IS NOT NULL THEN 'checkpoint'
            WHEN s.start_offset IS NOT NULL THEN 'caller' ELSE 'default' END AS chosen_from
FROM parts p
LEFT JOIN restored r USING (consumer_id, log_partition)
LEFT JOIN consumer_starts s USING (consumer_id, log_partition)
"""


def resolve_start_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each consumer starts in every partition: checkpoint, then caller, then -1."""
    store = Store(folder)
    parts = pos.consumer_partitions(store.read(spark, "consumers"), store.catalog(spark))
    restored = pos.restore_positions(store.read(spark, "source_checkpoints"))
    resolved = pos.resolve_starts(parts, store.read(spark, "consumer_starts"), restored)
    return resolved.select(pos.CONSUMER, PARTITION, "start_offset", "chosen_from")


CONSUMER_LAG_SQL = """
WITH parts AS (
  SELECT c.consumer_id, c.table_name, CAST(unnest(range(t.partition_count)) AS INTEGER) AS log_partition
  FROM consumers c JOIN lake_tables t ON t.table_name = c.table_name
), starts AS (
  SELECT p.*, coalesce(s.start_offset, -1) AS start_offset
  FROM parts p LEFT JOIN consumer_starts s USING (consumer_id, log_partition)
)
SELECT s.consumer_id, s.log_partition, s.start_offset, max(l.log_offset) AS last_offset,
       count(l.log_offset) FILTER (WHERE l.log_offset > s.start_offset) AS backlog
FROM starts s LEFT JOIN lake_log l
  ON l.table_name = s.table_name AND l.log_partition = s.log_partition
GROUP BY s.consumer_id, s.log_partition, s.start_offset
"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer and partition of its table: start, last stored offset and backlog.

    Caller start offsets are used (saved checkpoints are not); consumers of unknown tables
    give no rows; consumers with an invalid fetch size are still listed.
    """
    store = Store(folder)
    parts = pos.consumer_partitions(store.read(spark, "consumers"), store.catalog(spark))
    starts = pos.resolve_starts(parts, store.read(spark, "consumer_starts")).select(
        pos.CONSUMER, "table_name", PARTITION, "start_offset"
    )
    records = store.records(spark).select("table_name", PARTITION, OFFSET)
    return summary.consumer_backlog(starts, records)


GROUP_BALANCE_SQL = """
WITH readers AS (
  SELECT c.consumer_id, c.table_name, t.partition_count,
         row_number() OVER (PARTITION BY c.table_name ORDER BY c.consumer_id) - 1 AS place,
         count(*) OVER (PARTITION BY c.table_name) AS readers
  FROM consumers c JOIN lake_tables t USING (table_name) WHERE c.read_count >= 1
), dealt AS (
  SELECT r.*, p.log_partition FROM readers r, LATERAL (
    SELECT unnest(range(r.partition_count))::INT AS log_partition) p
  WHERE p.log_partition % r.readers = r.place
), counted AS (
  SELECT d.consumer_id, d.log_partition, count(l.log_offset) AS n
  FROM dealt d LEFT JOIN consumer_starts s USING (consumer_id, log_partition)
  LEFT JOIN lake_log l ON l.table_name = d.table_name AND l.log_partition = d.log_partition
    AND l.log_offset > coalesce(s.start_offset, -1)
  GROUP BY ALL
)
SELECT r.consumer_id, r.table_name,
       coalesce(list(c.log_partition ORDER BY c.log_partition) FILTER (c.log_partition IS NOT NULL), []) AS partitions,
       coalesce(sum(c.n), 0)::BIGINT AS n_records
FROM readers r LEFT JOIN counted c USING (consumer_id) GROUP BY ALL
"""


def consumer_group_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Which partitions each consumer of a shared table reads, and how many records it would get.

    Partitions are dealt in turn to the table's consumers, ordered by id. Consumers of unknown
    tables or with an invalid fetch size take no part. Each partition has one reader, so every
    stored record is counted once, and counts are summed before any shuffle of records.
    """
    store = Store(folder)
    group = Window.partitionBy("table_name")
    readers = (
        store.read(spark, "consumers").where("read_count >= 1")
        .join(store.catalog(spark).select("table_name", "partition_count"), "table_name")
        .withColumn("place", F.row_number().over(group.orderBy("consumer_id")) - 1)
        .withColumn("readers", F.count("*").over(group))
        .select("consumer_id", "table_name", F.filter(
            F.sequence(F.lit(0), F.col("partition_count") - 1), lambda p: p % F.col("readers") == F.col("place")
        ).cast("array<int>").alias("partitions"))
    )
    starts = store.read(spark, "consumer_starts").select("consumer_id", PARTITION, "start_offset")
    dealt = (
        readers.select("consumer_id", "table_name", F.explode("partitions").alias(PARTITION))
        .join(starts, ["consumer_id", PARTITION], "left")
        .select("consumer_id", "table_name", PARTITION, F.coalesce("start_offset", F.lit(-1)).alias("start_offset"))
    )
    records = store.records(spark).select("table_name", PARTITION, OFFSET)
    waiting = (
        join_small(records, dealt, ["table_name", PARTITION]).where(F.col(OFFSET) > F.col("start_offset"))
        .groupBy("consumer_id").agg(F.count("*").alias("n_records"))
    )
    return readers.join(waiting, "consumer_id", "left").select(
        "consumer_id", "table_name", "partitions", F.coalesce("n_records", F.lit(0)).alias("n_records")
    )


def _checked_consumer(spark: SparkSession, store: Store, consumer_id: str, read_count: int | None):
    row = store.consumer(spark, consumer_id)
    if row is None:
        raise KeyError(f"unknown consumer {consumer_id!r}")
    check = validation.check_consumers(
        store.read(spark, "consumers").where(F.col("consumer_id") == F.lit(consumer_id)),
        store.catalog(spark),
    ).collect()[0]
    if check.problem == "unknown_table":
        raise ValueError(f"consumer {consumer_id} reads unknown table {row.table_name!r}")
    r = read_count if read_count is not None else row.read_count
    return store.table(spark, row.table_name), r


def _caller_starts_sql(consumer_id: str) -> str:
    """Reference SQL: a consumer's caller start per partition of its table, -1 if absent."""
    return f"""
WITH parts AS (
  SELECT c.consumer_id, c.table_name, c.read_count,
         CAST(unnest(range(t.partition_count)) AS INTEGER) AS log_partition
  FROM consumers c JOIN lake_tables t ON t.table_name = c.table_name
  WHERE c.consumer_id = '{consumer_id}'
), starts AS (
  SELECT p.*, coalesce(s.start_offset, -1) AS start_offset
  FROM parts p LEFT JOIN consumer_starts s USING (consumer_id, log_partition)
), ranked AS (
  SELECT l.log_partition, l.log_offset, l.log_key, s.start_offset, s.read_count,
         row_number() OVER (PARTITION BY l.log_partition ORDER BY l.log_offset) AS k
  FROM lake_log l JOIN starts s ON l.table_name = s.table_name AND l.log_partition = s.log_partition
  WHERE l.log_offset > s.start_offset
)"""


BILLING_POLL_SQL = _caller_starts_sql("billing-sync") + """
SELECT log_partition, log_offset, log_key, CAST(k AS INTEGER) AS rank
FROM ranked WHERE k <= read_count
"""

CART_PAGING_SQL = _caller_starts_sql("cart-mirror") + """
SELECT log_partition, log_offset, CAST(ceil(k / 100) AS INTEGER) AS round FROM ranked
"""

METER_POSITIONS_AFTER_POLL_SQL = _caller_starts_sql("meter-agg") + """
SELECT s.log_partition, coalesce(max(r.log_offset), s.start_offset) AS last_offset
FROM starts s LEFT JOIN ranked r ON r.log_partition = s.log_partition AND r.k <= 1000
GROUP BY s.log_partition, s.start_offset
"""


def poll_bounded(spark: SparkSession, folder: str, consumer_id: str = "billing-sync") -> DataFrame:
    """One bounded poll of a consumer from its caller start offsets.

    Per partition, the first read_count records after the start in offset order, with
    their rank. A consumer whose read_count is null or below 1 is refused.
    """
    store = Store(folder)
    table, r = _checked_consumer(spark, store, consumer_id, None)
    check_read_count(r)
    starts = store.caller_starts(spark, consumer_id)
    return poll(spark, table, starts, r, columns=[]).select(PARTITION, OFFSET, KEY, "rank")


def poll_until_caught_up(
    spark: SparkSession, folder: str, consumer_id: str = "cart-mirror", read_count: int = 100
) -> DataFrame:
    """Which round of repeated bounded polls delivers each record after the start.

    Polling r records per partition per round, a record whose rank after its partition's
    start is k arrives in round ceil(k / r), and the first empty round ends paging. The
    ranks are computed in one pass (spread over many tasks even for a hot partition)
    rather than by running one job per round.
    """
    store = Store(folder)
    table, _ = _checked_consumer(spark, store, consumer_id, read_count)
    r = check_read_count(read_count)
    starts = store.caller_starts(spark, consumer_id)
    after = records_after(spark, table, starts, columns=[]).select(PARTITION, OFFSET)
    ranked = number_within(after, [PARTITION], [OFFSET], "_k", max_groups=table.partition_count)
    return ranked.select(
        PARTITION, OFFSET, F.ceil(F.col("_k") / F.lit(r)).cast("int").alias("round")
    )


def consumer_positions(
    spark: SparkSession, folder: str, consumer_id: str = "meter-agg", read_count: int = 1000
) -> DataFrame:
    """Positions after one bounded poll, saved with the consumer's checkpoint.

    One row per partition, idle ones included: the largest offset the poll delivered, or
    the start where it delivered nothing. Reading on from these positions delivers exactly
    the records the poll did not.
    """
    store = Store(folder)
    table, _ = _checked_consumer(spark, store, consumer_id, read_count)
    consumer = Consumer(
        spark,
        table,
        new_work_dir(spark, f"consumer-{consumer_id}"),
        consumer_id=consumer_id,
        start_offsets=store.caller_starts(spark, consumer_id),
        read_count=read_count,
    )
    consumer.commit_delivered(consumer.poll(columns=[]).select(PARTITION, OFFSET))
    return Consumer(spark, table, consumer.checkpoint, consumer_id).positions_frame()
