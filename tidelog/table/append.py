"""Appending a batch of rows to a table: route, number, write, commit once.

Each row gets a partition from its key and the next offset of that partition, in the
caller's order. The append is one atomic commit, identified by (writer id, batch id): the
same batch handed over twice is written once, which is what makes streaming writes exactly
once when Spark replays a micro-batch after a failure.

Steps:

1. If (writer, batch) is already committed, do nothing.
2. Order the rows within each partition: range-partition and sort them (a large partition
   spreads over many tasks; see ``tidelog.operators.numbering``) and count them per task.
   The counts also reveal null keys, which stop the append before anything is written.
3. Under the table's writer lock: read the last offset of every partition from the newest log
   entry, add it to each row's number, and write the rows to a staging folder.
4. Create the next log entry and move the staging folder into ``data/``. Until then readers see
   nothing of it. If another writer took the entry first, number and write the rows again.

The lock spares writers such repeated work. Appends become visible in offset order: a reader never
sees a later offset range before an earlier one.

A writer with many micro-batches waiting hands them over together (``append_batches``). They become one
commit that records each of their ids, so the work follows the rows and not the number of micro-batches.
"""
from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions import KEY, OFFSET, PARTITION, WRITE_TS, key_partition
from tidelog.operators.joins import join_small
from tidelog.operators.numbering import apply_numbers, tag_ranges
from tidelog.sources.catalog import LakeTable
from tidelog.table.layout import TableLog, batch_dir_name, check_writer_id, joined_ranges


# Rows per range (task) when the number of ranges is sized from a known row count.
ROWS_PER_RANGE = 1_000_000

# Batch ids that one task puts into order to find the unbroken runs among them.
IDS_PER_TASK = 100_000


def ranges_for(rows: int, spark) -> int:
    """Tasks to order and write ``rows`` rows: about one per ``ROWS_PER_RANGE`` rows, at
    least one and at most the session's shuffle partitions."""
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(most, -(-rows // ROWS_PER_RANGE)))


class AppendError(ValueError):
    """An append was refused; nothing of it became visible."""


class OvertakenError(RuntimeError):
    """Another append committed first, so the rows need other offsets."""


@dataclass(frozen=True)
class AppendResult:
    written: bool
    rows: int
    seq: int
    last_offsets: dict
    folder: str | None = None


def now_utc() -> Column:
    """The current time as a zone-less UTC timestamp."""
    return F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()).cast("timestamp_ntz")


def project_columns(df: DataFrame, table: LakeTable, columns: list[str] | None = None) -> DataFrame:
    """Shape input rows into the table's payload columns, in table order.

    Listed columns take the row's same-named values cast to the table's types; the other
    payload columns are null. Listing order does not matter. A listed column the table
    lacks, a repeated name or an empty list is an error, raised before anything is written.
    """
    spec = table.spec
    listed = list(spec.columns) if columns is None else list(columns)
    if not listed and spec.columns:
        raise AppendError("the insert column list is empty")
    if len(set(listed)) != len(listed):
        raise AppendError(f"the insert column list repeats a name: {listed}")
    unknown = [c for c in listed if c not in spec.columns]
    if unknown:
        raise AppendError(f"table {spec.name} has no column(s) {unknown}")
    missing = [c for c in listed if c not in df.columns]
    if missing:
        raise AppendError(f"the input rows lack listed column(s) {missing}")
    schema = spec.payload_schema()
    payload = [
        (F.col(c).cast(schema[c].dataType) if c in listed else F.lit(None).cast(schema[c].dataType)).alias(c)
        for c in spec.columns
    ]
    carried = [c for c in df.columns if c.startswith("_order") or c in (PARTITION, OFFSET)]
    return df.select(F.col(KEY), *payload, *carried)


def route(df: DataFrame, table: LakeTable) -> DataFrame:
    """Add log_partition from the key alone: the table's rule, or the key hash."""
    spec = table.spec
    if spec.partition_rule:
        part = F.expr(spec.partition_rule).cast("int")
    else:
        part = key_partition(KEY, spec.partition_count)
    return df.withColumn(PARTITION, F.when(F.col(KEY).isNotNull(), part))


def _ordered_input(df: DataFrame, order_by: list[str | Column] | None) -> tuple[DataFrame, list[str]]:
    """Carry the caller's ordering columns under private names through the projection."""
    if not order_by:
        return df, []
    names = []
    for i, c in enumerate(order_by):
        name = f"_order{i}"
        df = df.withColumn(name, F.col(c) if isinstance(c, str) else c)
        names.append(name)
    return df, names


def append(
    df: DataFrame,
    table: LakeTable,
    writer_id: str = "writer",
    batch_id: int = 0,
    order_by: list[str | Column] | None = None,
    columns: list[str] | None = None,
    rows_per_file: int | None = None,
    num_ranges: int | None = None,
) -> AppendResult:
    """Append ``df`` (with a ``log_key`` column and payload columns) to ``table``.

    ``order_by`` gives the order in which rows take offsets within a partition, typically the
    arrival order. ``rows_per_file`` bounds the rows of each written file. ``num_ranges``
    sets how many tasks order and write the rows (default: about one per million rows, at
    most the session's shuffle partitions). Rows with a null key make the whole append fail with nothing written.
    """
    check_writer_id(writer_id)
    log = TableLog(df.sparkSession, table)
    if log.is_committed(writer_id, batch_id):
        seq, last = log.last_offsets()
        return AppendResult(False, 0, seq, last)
    return _append(df, table, log, writer_id, [[batch_id, batch_id]], order_by, columns, rows_per_file, num_ranges)


def append_batches(
    df: DataFrame,
    table: LakeTable,
    writer_id: str,
    batch_col: str,
    order_by: list[str | Column] | None = None,
    columns: list[str] | None = None,
    rows_per_file: int | None = None,
) -> AppendResult:
    """Append all micro-batches waiting in ``df`` as one commit; ``batch_col`` holds each row's batch id.

    Rows get the addresses that appending one micro-batch after the other, by ascending id, would give
    them. Every id is recorded: micro-batches committed before, alone or with others, are left out, and
    handing one over again later writes nothing. The other arguments are those of ``append``.
    """
    check_writer_id(writer_id)
    log = TableLog(df.sparkSession, table)
    order = [F.col(batch_col), *(order_by or [KEY])]
    while True:
        waiting = _without_batches(df, batch_col, log.committed(writer_id))
        batches = _id_ranges(waiting, batch_col)
        if not batches:
            seq, last = log.last_offsets()
            return AppendResult(False, 0, seq, last)
        result = _append(waiting, table, log, writer_id, batches, order, columns, rows_per_file)
        if result.written:
            return result
        # Some of the batches were committed from elsewhere meanwhile; go on with the others.


def _without_batches(df: DataFrame, batch_col: str, done: list[list[int]]) -> DataFrame:
    """The rows whose batch id lies in none of the ranges."""
    if not done:
        return df
    ranges = df.sparkSession.createDataFrame(done, "_low long, _high long")
    return df.join(F.broadcast(ranges), F.col(batch_col).between(F.col("_low"), F.col("_high")), "left_anti")


def _id_ranges(df: DataFrame, batch_col: str) -> list[list[int]]:
    """The batch ids in ``df`` as ranges, so that only a few numbers reach the driver."""
    part = F.floor(F.col("id") / IDS_PER_TASK)
    place = F.row_number().over(Window.partitionBy(part).orderBy("id"))
    ids = df.select(F.col(batch_col).cast("long").alias("id")).distinct()
    runs = ids.select("id", part.alias("part"), (F.col("id") - place).alias("run"))
    found = runs.groupBy("part", "run").agg(F.min("id"), F.max("id")).collect()
    if any(low is None for _, _, low, _ in found):
        raise AppendError("rows without a batch id cannot be written")
    return joined_ranges([[low, high] for _, _, low, high in found])


def _append(
    df: DataFrame,
    table: LakeTable,
    log: TableLog,
    writer_id: str,
    batches: list[list[int]],
    order_by: list[str | Column] | None,
    columns: list[str] | None,
    rows_per_file: int | None,
    num_ranges: int | None = None,
) -> AppendResult:
    """Order, number and commit the rows of the batches whose ids lie in the ranges ``batches``."""
    spark = df.sparkSession
    with_order, order_names = _ordered_input(df, order_by)
    shaped = route(project_columns(with_order, table, columns), table)
    if num_ranges is None:
        # A row count reads only the columns filters need, and spares small appends from
        # being cut into as many ranges (and files) as the session's shuffle partitions.
        num_ranges = ranges_for(shaped.count(), spark)
    # Ordering rows does not depend on the stored offsets, so it runs before the lock.
    tags = tag_ranges(
        shaped,
        [PARTITION],
        [F.col(n) for n in order_names] or [F.col(KEY)],
        num_ranges=num_ranges,
        max_groups=table.partition_count + 1,
        keep="cache",
    )
    try:
        return _number_and_commit(tags, table, log, writer_id, batches, rows_per_file)
    finally:
        tags.release()


def _number_and_commit(tags, table: LakeTable, log: TableLog, writer_id: str, batches: list[list[int]],
                       rows_per_file: int | None) -> AppendResult:
    spark = tags.ranged.sparkSession
    totals = tags.totals
    if totals is None:
        # Too many ranges and partitions to sum on the driver: count per partition instead.
        totals = {
            (r[PARTITION],): int(r["n"])
            for r in tags.ranged.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("n")).collect()
        }
    if (None,) in totals:
        raise AppendError("rows with a null key cannot be written")
    counts = {int(k[0]): int(v) for k, v in totals.items()}

    def write(seq: int, base: dict[int, int]) -> AppendResult:
        if tags.per_task is not None:
            addressed = apply_numbers(tags, OFFSET, {(p,): o for p, o in base.items()})
        else:
            bases = spark.createDataFrame(sorted(base.items()), f"{PARTITION} int, _base long")
            addressed = join_small(
                apply_numbers(tags, "_row_no"), bases, on=[PARTITION], how="left", known_rows=len(base)
            ).withColumn(OFFSET, F.col("_base") + F.col("_row_no"))
        return _write_and_commit(
            addressed, table, log, seq, base, writer_id, batches, rows_per_file, counts=counts
        )

    return _commit_once(log, writer_id, batches, write)


def _commit_once(log: TableLog, writer_id: str, batches: list[list[int]], write) -> AppendResult:
    """Call ``write`` with the table's newest state until it commits, unless one of the batches already is."""
    with log.locked():
        while True:
            seq, base = log.last_offsets()
            done = log.committed(writer_id)
            if any(low <= high_done and low_done <= high for low, high in batches for low_done, high_done in done):
                return AppendResult(False, 0, seq, base)
            try:
                return write(seq, base)
            except OvertakenError:
                continue


def import_records(
    df: DataFrame,
    table: LakeTable,
    writer_id: str = "import",
    batch_id: int = 0,
    rows_per_file: int | None = None,
) -> AppendResult:
    """Append records that already carry their address (log_partition, log_offset).

    Used to move records between stores unchanged. Every partition's imported offsets must lie
    after its last stored offset, and partitions must be within 0..n-1.
    """
    check_writer_id(writer_id)
    spark = df.sparkSession
    log = TableLog(spark, table)
    shaped = project_columns(df, table).withColumn(PARTITION, F.col(PARTITION).cast("int"))
    shaped = shaped.withColumn(OFFSET, F.col(OFFSET).cast("long"))
    batches = [[batch_id, batch_id]]

    def write(seq: int, base: dict[int, int]) -> AppendResult:
        return _write_and_commit(
            shaped, table, log, seq, base, writer_id, batches, rows_per_file, dense=False
        )

    return _commit_once(log, writer_id, batches, write)


def _write_and_commit(
    addressed: DataFrame,
    table: LakeTable,
    log: TableLog,
    seq: int,
    base: dict[int, int],
    writer_id: str,
    batches: list[list[int]],
    rows_per_file: int | None,
    dense: bool = True,
    counts: dict[int, int] | None = None,
) -> AppendResult:
    """Write staged rows, check them, and commit them.

    ``counts`` (rows per partition, known exactly from numbering) replaces reading the
    staged address columns back; without it the staged files are checked.
    """
    spark = addressed.sparkSession
    out_cols = [PARTITION, OFFSET, KEY, WRITE_TS, *table.spec.columns]
    staged = addressed.withColumn(WRITE_TS, now_utc()).select(*out_cols)
    staging = log.new_staging()
    writer = staged.write.mode("errorifexists")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(rows_per_file))
    try:
        writer.parquet(staging)
        if counts is not None:
            last = dict(base)
            for p, n in counts.items():
                if not 0 <= p < table.partition_count:
                    raise AppendError(f"partition {p} is outside 0..{table.partition_count - 1}")
                last[p] = base.get(p, -1) + n
            total = sum(counts.values())
        else:
            last, total = _check_staged(spark, staging, table, base, dense)
    except Exception:
        log.fs.delete(staging)
        raise
    return _commit(log, staging, seq, last, total, writer_id, batches, base)


def _check_staged(spark, staging: str, table: LakeTable, base: dict[int, int], dense: bool):
    """Read the staged address columns back and check partitions, keys and offsets."""
    stats = (
        spark.read.parquet(staging)
        .groupBy(PARTITION)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(OFFSET).alias("lo"),
            F.max(OFFSET).alias("hi"),
            F.count(F.when(F.col(KEY).isNull(), 1)).alias("null_keys"),
            F.count_distinct(OFFSET).alias("distinct_offsets"),
        )
        .collect()
    )
    last = dict(base)
    total = 0
    for row in stats:
        if row["null_keys"] or row[PARTITION] is None:
            raise AppendError("rows with a null key cannot be written")
        p = int(row[PARTITION])
        if not 0 <= p < table.partition_count:
            raise AppendError(f"partition {p} is outside 0..{table.partition_count - 1}")
        if row["lo"] <= base.get(p, -1):
            raise AppendError(f"offsets of partition {p} would overlap stored records")
        if row["distinct_offsets"] != row["n"]:
            raise AppendError(f"an address of partition {p} occurs more than once")
        if dense and row["hi"] - base.get(p, -1) != row["n"]:
            raise AppendError(f"offsets of partition {p} are not dense")
        last[p] = max(last.get(p, -1), int(row["hi"]))
        total += int(row["n"])
    return last, total


def _commit(log: TableLog, staging: str, seq: int, last: dict, total: int, writer_id: str,
            batches: list[list[int]], base: dict) -> AppendResult:
    if total == 0:
        log.fs.delete(staging)
        return AppendResult(False, 0, seq, base)
    new_seq = seq + 1
    target = f"{log.data_folder()}/{batch_dir_name(new_seq, writer_id, batches[0][0])}"
    if not log.commit(new_seq, staging, target, last, total, writer_id, batches):
        log.fs.delete(staging)
        raise OvertakenError(f"another append to {log.root} committed first")
    return AppendResult(True, total, new_seq, last, target)
