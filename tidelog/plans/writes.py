"""Jobs that write tables in batches: appends, column subsets, re-keying and replays.

Each job takes (spark, store folder), writes into fresh tables under the session's
checkpoint folder, reads the result back and returns it as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import KEY, OFFSET, PARTITION
from tidelog.operators.numbering import number_within
from tidelog.session import new_work_dir
from tidelog.sources.catalog import TableSpec
from tidelog.sources.store import Store
from tidelog.table.append import AppendError, append, append_batches, import_records
from tidelog.table.layout import create_table
from tidelog.table.writer import (
    ARRIVAL_ORDER,
    as_records,
    fresh_table,
    load_writer,
    quarantine,
    split_null_keys,
)


def _accepted_feed(spark: SparkSession, store: Store, writer_id: str, work: str) -> DataFrame:
    """The writer's feed rows with null keys set aside in ``work``/quarantine."""
    return quarantine(store.feed(spark, writer_id), f"{work}/quarantine")


def batch_append(spark: SparkSession, folder: str, writer_id: str = "w_alerts") -> DataFrame:
    """Append a writer's accepted feed rows to an empty table as one batch, and read it back.

    Each row takes a partition from its key and the next dense offset of that partition in
    arrival order (arrival_ts, recv_seq).
    """
    store = Store(folder)
    cfg = load_writer(spark, store, writer_id)
    work = new_work_dir(spark, f"batch-append-{writer_id}")
    table = fresh_table(spark, store, cfg.target_table, f"{work}/table")
    rows = as_records(_accepted_feed(spark, store, writer_id, work))
    append(rows, table, writer_id=writer_id, batch_id=0, order_by=ARRIVAL_ORDER,
           columns=list(cfg.insert_columns))
    return table.read(spark).select(PARTITION, OFFSET, KEY, *cfg.insert_columns)


def insert_columns(spark: SparkSession, folder: str, writer_id: str = "w_cart") -> DataFrame:
    """Write a writer's rows into the columns it lists; the table's other columns are null.

    A writer listing a column the table lacks fails before anything is written.
    """
    store = Store(folder)
    row = store.writer(spark, writer_id)
    spec = store.spec(spark, row.target_table)
    unknown = [c for c in row.insert_columns if c not in spec.columns]
    if unknown:
        raise AppendError(f"writer {writer_id} lists column(s) {unknown} that {spec.name} lacks")
    work = new_work_dir(spark, f"insert-columns-{writer_id}")
    table = fresh_table(spark, store, row.target_table, f"{work}/table")
    rows = as_records(_accepted_feed(spark, store, writer_id, work))
    append(rows, table, writer_id=writer_id, batch_id=0, order_by=ARRIVAL_ORDER,
           columns=list(row.insert_columns))
    return table.read(spark).select(PARTITION, OFFSET, KEY, *table.spec.columns)


def append_offsets_continue(
    spark: SparkSession, folder: str, writer_id: str = "w_cart"
) -> DataFrame:
    """Append to a table that already holds records; new offsets continue after the last.

    The table starts with the target's stored records at their stored addresses; the
    writer's accepted rows are then appended as one batch, and the appended rows returned.
    """
    store = Store(folder)
    cfg = load_writer(spark, store, writer_id)
    work = new_work_dir(spark, f"append-continue-{writer_id}")
    table = fresh_table(spark, store, cfg.target_table, f"{work}/table")
    stored = store.table(spark, cfg.target_table).read(spark)
    import_records(stored, table, writer_id="import", batch_id=0)
    rows = as_records(_accepted_feed(spark, store, writer_id, work))
    result = append(rows, table, writer_id=writer_id, batch_id=0, order_by=ARRIVAL_ORDER,
                    columns=list(cfg.insert_columns))
    appended = spark.read.schema(table.read_schema()).parquet(result.folder)
    return appended.select(PARTITION, OFFSET, KEY, *table.spec.columns)


def rekey_copy(
    spark: SparkSession,
    folder: str,
    table_name: str = "access_audit",
    new_key: str = "kind",
    partitions: int = 4,
) -> DataFrame:
    """Copy a table under a new key into a new table; records without a new key are refused.

    The new table keeps each record's old address (src_partition, src_offset), its old key
    (account) and event_time; its records are regrouped under the new key's partitions with
    dense offsets, in old address order.
    """
    store = Store(folder)
    source = store.table(spark, table_name).read(spark)
    work = new_work_dir(spark, f"rekey-{table_name}")
    spec = TableSpec(
        name=f"{table_name}_by_{new_key}",
        partition_count=partitions,
        key_column=new_key,
        columns=("src_partition", "src_offset", "account", "event_time"),
        column_types=("int", "bigint", "string", "timestamp_ntz"),
    )
    target = create_table(spark, f"{work}/table", spec)
    rows = source.select(
        F.col(new_key).alias("rec_key"),
        F.col(PARTITION).alias("src_partition"),
        F.col(OFFSET).alias("src_offset"),
        F.col(KEY).alias("account"),
        "event_time",
    )
    accepted = as_records(quarantine(rows, f"{work}/quarantine"))
    append(accepted, target, writer_id="rekey", batch_id=0,
           order_by=["src_partition", "src_offset"])
    return target.read(spark).select(*spec.columns, KEY, PARTITION, OFFSET)


ALERTS_PAYLOAD_SQL = """
SELECT log_key, event_time, kind, amount, tags, origin FROM lake_log WHERE table_name = 'sensor_alerts'
"""


def nested_payload_roundtrip(
    spark: SparkSession, folder: str, table_name: str = "sensor_alerts", partitions: int = 2
) -> DataFrame:
    """Write a table's records (list and struct columns included) to a new table, read back."""
    store = Store(folder)
    source_table = store.table(spark, table_name)
    work = new_work_dir(spark, f"roundtrip-{table_name}")
    target = fresh_table(spark, store, table_name, f"{work}/table", partitions=partitions)
    append(source_table.read(spark), target, writer_id="roundtrip", batch_id=0,
           order_by=[PARTITION, OFFSET])
    return target.read(spark).select(KEY, *target.spec.columns)


METER_FEED_SIDES_SQL = """
SELECT recv_seq, msg_id, rec_key, rec_key IS NOT NULL AS accepted
FROM ingest_feed WHERE writer_id = 'w_meter_main'
"""


def quarantine_null_keys(spark: SparkSession, folder: str, writer_id: str = "w_meter_main") -> DataFrame:
    """Split a writer's rows into accepted and rejected (null key); only accepted are written.

    Rejected rows go to a quarantine folder; accepted rows are appended to a fresh table.
    Returns one row per input row with its side.
    """
    store = Store(folder)
    cfg = load_writer(spark, store, writer_id)
    work = new_work_dir(spark, f"quarantine-{writer_id}")
    table = fresh_table(spark, store, cfg.target_table, f"{work}/table")
    feed = store.feed(spark, writer_id)
    accepted = quarantine(feed, f"{work}/quarantine")
    append(as_records(accepted), table, writer_id=writer_id, batch_id=0,
           order_by=ARRIVAL_ORDER, columns=list(cfg.insert_columns))
    rejected = spark.read.schema(feed.schema).parquet(f"{work}/quarantine")
    cols = ["recv_seq", "msg_id", "rec_key"]
    return accepted.select(*cols, F.lit(True).alias("accepted")).unionByName(
        rejected.select(*cols, F.lit(False).alias("accepted"))
    )


CART_ACCEPTED_COUNTS_SQL = """
SELECT 'w_cart' AS writer_id, count(*) AS n_accepted, count(*) AS n_written
FROM ingest_feed WHERE writer_id = 'w_cart' AND rec_key IS NOT NULL
"""


def idempotent_batch_replay(
    spark: SparkSession, folder: str, writer_id: str = "w_cart", batch_rows: int = 250
) -> DataFrame:
    """Hand a writer its micro-batches, then two of them again: the replays write nothing.

    Accepted rows in arrival order are cut into micro-batches of ``batch_rows`` with ids
    0, 1, 2, ...; all of them wait and are appended together, each under its own id. Then batch 0
    and the last batch are handed over again under the same writer and ids.
    """
    store = Store(folder)
    cfg = load_writer(spark, store, writer_id)
    work = new_work_dir(spark, f"replay-{writer_id}")
    table = fresh_table(spark, store, cfg.target_table, f"{work}/table")
    accepted, _ = split_null_keys(store.feed(spark, writer_id))
    numbered = number_within(accepted, [], ARRIVAL_ORDER, "_arrival_no").withColumn(
        "_micro_batch", F.floor((F.col("_arrival_no") - 1) / F.lit(batch_rows)).cast("long")
    )
    # Stage the numbered rows once, so a micro-batch holds the same rows each time it is handed over.
    numbered.write.parquet(f"{work}/staged")
    staged = spark.read.parquet(f"{work}/staged")
    n_accepted = staged.count()
    n_batches = -(-n_accepted // batch_rows)
    replays = [0, n_batches - 1] if n_batches else []
    append_batches(as_records(staged), table, writer_id, "_micro_batch",
                   order_by=ARRIVAL_ORDER, columns=list(cfg.insert_columns))
    for b in replays:
        part = staged.where(F.col("_micro_batch") == F.lit(b))
        append(as_records(part), table, writer_id=writer_id, batch_id=b,
               order_by=ARRIVAL_ORDER, columns=list(cfg.insert_columns))
    n_written = table.read(spark, columns=[]).count()
    return spark.createDataFrame(
        [(writer_id, n_accepted, n_written)], "writer_id string, n_accepted bigint, n_written bigint"
    )
