"""Cleaning up a table: removing records and merging small files, at unchanged addresses.

The records that stay are written in offset order as a few large files into a new data folder, which
appears with one rename. Earlier files are left alone, so whoever reads them finishes undisturbed;
``replaced_folders`` names the folders that nobody needs once such readers are done. The highest
offset ever given out is kept with the data, so an append never gives out a removed one again, and
batches written before stay known, so a replayed batch is not written twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import KEY, OFFSET, PARTITION, WRITE_TS
from tidelog.sources.catalog import LakeTable
from tidelog.table.layout import TableLog, batch_dir_name, data_folder, generation, open_table

# One task sorts and writes a file, so this bounds its memory: about 0.4 GB with a dozen columns.
ROWS_PER_FILE = 1_000_000


def clean_table(
    spark: SparkSession, table: LakeTable, keep: Column, records: DataFrame | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> LakeTable:
    """Keep only the records where ``keep`` is true, in large files; returns the table as it is then.

    ``records`` (with addresses and ``write_ts``) fills the table from elsewhere, for example from a
    log that many tables share; the table must then be empty. By default its own records are used.
    """
    log = TableLog(spark, table)
    with log.locked():
        seq, last = log.last_offsets()
        if records is None:
            records = open_table(spark, log.root).read(spark)
        elif seq >= 0:
            raise ValueError(f"table {table.name} already holds records")
        else:
            highest = records.groupBy(PARTITION).agg(F.max(OFFSET).alias("last")).collect()
            last |= {int(r[PARTITION]): int(r["last"]) for r in highest}
        kept = records.where(keep).select(PARTITION, OFFSET, KEY, WRITE_TS, *table.spec.columns)
        rows = kept.select(PARTITION).count()
        files = max(1, -(-rows // rows_per_file))
        staging = f"{log.root}/_staging/{uuid.uuid4().hex}"
        number = generation(log.fs, log.root) + 1
        folder = f"{staging}/{batch_dir_name(seq + 1, 'clean-up', number)}"
        ordered = kept.repartitionByRange(files, PARTITION, OFFSET).sortWithinPartitions(PARTITION, OFFSET)
        ordered.write.parquet(folder)
        if not log.commit(seq + 1, staging, data_folder(log.root, number), last, rows):
            log.fs.delete(staging)
            raise RuntimeError(f"records were appended to {log.root} during the clean-up; run it again")
    return open_table(spark, log.root)


def replaced_folders(spark: SparkSession, table: LakeTable) -> list[str]:
    """Data folders from before the last clean-up; they may be deleted once no reader needs them."""
    log = TableLog(spark, table)
    return [data_folder(log.root, n) for n in range(generation(log.fs, log.root))]
