"""Mirroring a store: all tables, every record at its own address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.fs import HadoopFS
from tidelog.functions import OFFSET, PARTITION, TABLE_NAME
from tidelog.operators.joins import join_small
from tidelog.sources.catalog import MAX_FILE_AGE
from tidelog.sources.jobs import NamedJob
from tidelog.sources.store import LOG_SCHEMA, Store
from tidelog.streaming.deliver import deliver_stream


def _copy_new_tables(spark: SparkSession, source: Store, target: Store) -> None:
    """Add tables that the target's catalog lacks, those without records too."""
    new = source.catalog(spark)
    if HadoopFS(spark).exists(target.catalog_path):
        new = new.join(F.broadcast(target.catalog(spark).select(TABLE_NAME)), TABLE_NAME, "left_anti")
    if not new.isEmpty():
        new.coalesce(1).write.mode("append").parquet(target.catalog_path)


def mirror_store(
    spark: SparkSession, source: Store, target: Store, name: str, files_per_batch: int | None = None
) -> dict:
    """Copy what was stored in ``source`` since the last run of the job ``name``; returns its report.

    Records keep their table, partition, offset and write time, so positions saved for the source hold
    for the mirror too. Records of unknown tables, or outside their table's partitions, are left out.
    ``run`` tells which run copied a record. The report counts records and gives the last offset for
    each ``table/partition`` that grew. A run that fails and is started again loses and repeats nothing.
    """
    _copy_new_tables(spark, source, target)
    job = NamedJob(spark, target.folder, name)
    run = job.run()
    reader = (
        spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    tables = source.catalog(spark).select(TABLE_NAME, "partition_count")
    records = join_small(reader.parquet(source.log_path), tables, [TABLE_NAME])
    records = records.where((F.col(PARTITION) >= 0) & (F.col(PARTITION) < F.col("partition_count")))
    deliver_stream(
        records.drop("partition_count").withColumn("run", F.lit(run)),
        target.log_path, job.checkpoint, order_cols=(TABLE_NAME, PARTITION, OFFSET),
    ).awaitTermination()
    report = {"run": run, "records": 0, "partitions": {}}
    for row in mirrored(spark, target).where(F.col("run") == run).groupBy(TABLE_NAME, PARTITION).agg(
        F.count(F.lit(1)).alias("records"), F.max(OFFSET).alias("last_offset")
    ).collect():
        report["records"] += row.records
        report["partitions"][f"{row[TABLE_NAME]}/{row[PARTITION]}"] = [row.records, row.last_offset]
    job.end(run, report)
    return report


def mirrored(spark: SparkSession, target: Store) -> DataFrame:
    """The records of a mirror with the run that copied each; empty before the first copy."""
    schema = f"{LOG_SCHEMA}, run int"
    if not HadoopFS(spark).exists(target.log_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(target.log_path)
