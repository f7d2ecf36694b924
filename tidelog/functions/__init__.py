"""Column expressions shared by the sources, sinks and operators.

All of them are built-in Spark SQL expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record address and key columns carried by every stored record.
TABLE_NAME = "table_name"
PARTITION = "log_partition"
OFFSET = "log_offset"
KEY = "log_key"
WRITE_TS = "write_ts"

# The offset that means "nothing consumed yet": reading starts at offset 0.
NOTHING_READ = -1


def key_partition(key: Column | str, num_partitions: int) -> Column:
    """Partition of a record key: a stable hash of the exact key text, modulo the count.

    The hash sees the key byte for byte, so keys that differ in case, blanks or Unicode
    form land independently, and a key always lands in the same partition.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(key_col), F.lit(num_partitions)).cast("int")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, read as UTC."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts_col.cast("timestamp_ntz"))


def tick(ts: Column | str, interval_ms: int) -> Column:
    """Number of the epoch-aligned timer interval a timestamp falls in.

    A timestamp exactly on a boundary belongs to the later interval.
    """
    micros = epoch_micros(ts)
    width = F.lit(int(interval_ms) * 1000)
    return ((micros - F.pmod(micros, width)) / width).cast("long")


def split_state_entry(entry: Column | str) -> tuple[Column, Column]:
    """Split a saved position ``"<partition>_<offset>"`` at its first underscore.

    Returns (partition, offset) as int and bigint; either is null when the entry does not
    have that form, so callers can skip it.
    """
    text = F.col(entry) if isinstance(entry, str) else entry
    pattern = r"^(-?[0-9]+)_(-?[0-9]+)$"
    ok = text.rlike(pattern)
    part = F.when(ok, F.regexp_extract(text, pattern, 1).try_cast("int"))
    offset = F.when(ok, F.regexp_extract(text, pattern, 2).try_cast("long"))
    return part, offset


def state_entry(partition: Column | str, offset: Column | str) -> Column:
    """Format a position as the saved text ``"<partition>_<offset>"``."""
    p = F.col(partition) if isinstance(partition, str) else partition
    o = F.col(offset) if isinstance(offset, str) else offset
    return F.concat_ws("_", p.cast("string"), o.cast("string"))
