"""A store folder: the catalog, the shared log and the job tables kept beside them.

Paths are ``<folder>/<name>.parquet``: ``lake_tables`` (catalog), ``lake_log`` (records of
every table), ``ingest_feed`` (rows arriving at writers), ``sink_jobs`` (writer settings),
``consumers``, ``consumer_starts`` (caller start offsets) and ``source_checkpoints``
(checkpoint lists saved by earlier readers).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.sources.catalog import LakeTable, TableSpec, shared_log_table, table_spec

FEED_SCHEMA = (
    "recv_seq bigint, writer_id string, arrival_ts timestamp_ntz, msg_id bigint, rec_key string, "
    "event_time timestamp_ntz, source string, kind string, amount double, attrs string, "
    "tags array<string>, origin struct<host:string,zone:string>"
)

LOG_SCHEMA = (
    "table_name string, log_partition int, log_offset bigint, log_key string, write_ts timestamp_ntz, "
    "event_time timestamp_ntz, source string, kind string, amount double, attrs string, "
    "tags array<string>, origin struct<host:string,zone:string>"
)


@dataclass(frozen=True)
class Store:
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    @property
    def catalog_path(self) -> str:
        return self.path("lake_tables")

    @property
    def log_path(self) -> str:
        return self.path("lake_log")

    def catalog(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "lake_tables")

    def records(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "lake_log")

    def spec(self, spark: SparkSession, name: str) -> TableSpec:
        return table_spec(spark, self.catalog_path, name)

    def table(self, spark: SparkSession, name: str) -> LakeTable:
        return shared_log_table(spark, self.catalog_path, self.log_path, name)

    def consumer(self, spark: SparkSession, consumer_id: str):
        """The consumer's settings row (table_name, read_count), or None if unknown."""
        rows = (
            self.read(spark, "consumers")
            .where(F.col("consumer_id") == F.lit(consumer_id))
            .limit(1)
            .collect()
        )
        return rows[0] if rows else None

    def caller_starts(self, spark: SparkSession, consumer_id: str) -> dict[int, int | None]:
        """The caller's start offsets of one consumer (one entry per partition at most)."""
        rows = (
            self.read(spark, "consumer_starts")
            .where(F.col("consumer_id") == F.lit(consumer_id))
            .select("log_partition", "start_offset")
            .collect()
        )
        return {int(r.log_partition): (None if r.start_offset is None else int(r.start_offset)) for r in rows}

    def writer(self, spark: SparkSession, writer_id: str):
        rows = (
            self.read(spark, "sink_jobs")
            .where(F.col("writer_id") == F.lit(writer_id))
            .limit(1)
            .collect()
        )
        if not rows:
            raise KeyError(f"unknown writer {writer_id!r}")
        return rows[0]

    def feed(self, spark: SparkSession, writer_id: str | None = None) -> DataFrame:
        df = spark.read.schema(FEED_SCHEMA).parquet(self.path("ingest_feed"))
        if writer_id is not None:
            df = df.where(F.col("writer_id") == F.lit(writer_id))
        return df
