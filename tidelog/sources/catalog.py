"""Table descriptions and handles on stored records.

A lake table is a set of records addressed by (log_partition, log_offset) and keyed by
log_key, with a fixed list of payload columns. Its records live either in a shared log that
holds many tables told apart by a ``table_name`` column, or in a table folder written by
this library (see ``tidelog.table``). Either way, reading goes through Spark's Parquet
source with an explicit schema, so only the columns a job uses are read and filters on the
address columns reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidelog.functions import KEY, OFFSET, PARTITION, TABLE_NAME, WRITE_TS

ADDRESS_FIELDS = [
    StructField(PARTITION, IntegerType()),
    StructField(OFFSET, LongType()),
    StructField(KEY, StringType()),
    StructField(WRITE_TS, TimestampNTZType()),
]

@dataclass(frozen=True)
class TableSpec:
    """What a table is: its name, partition count, key column and payload columns.

    ``partition_rule`` optionally replaces the default key hash with a SQL expression over
    ``log_key`` that yields an int in 0..partition_count-1; it is stored with the table so
    every writer routes a key the same way.
    """

    name: str
    partition_count: int
    key_column: str
    columns: tuple[str, ...]
    column_types: tuple[str, ...]
    partition_rule: str | None = None

    def __post_init__(self):
        if self.partition_count < 1:
            raise ValueError(f"table {self.name}: partition_count must be at least 1")
        if len(self.columns) != len(self.column_types):
            raise ValueError(f"table {self.name}: columns and column_types differ in length")
        if len(set(self.columns)) != len(self.columns):
            raise ValueError(f"table {self.name}: a payload column is named twice")

    def payload_schema(self) -> StructType:
        ddl = ", ".join(f"`{c}` {t}" for c, t in zip(self.columns, self.column_types))
        return DataType.fromDDL(ddl) if ddl else StructType([])

    def to_json(self) -> dict:
        return {
            "name": self.name,
            "partition_count": self.partition_count,
            "key_column": self.key_column,
            "columns": list(self.columns),
            "column_types": list(self.column_types),
            "partition_rule": self.partition_rule,
        }

    @staticmethod
    def from_json(value: dict) -> "TableSpec":
        return TableSpec(
            name=value["name"],
            partition_count=int(value["partition_count"]),
            key_column=value["key_column"],
            columns=tuple(value["columns"]),
            column_types=tuple(value["column_types"]),
            partition_rule=value.get("partition_rule"),
        )

# Spark's file source skips files much older than the newest one it has seen (by default, seven
# days), which would lose files that land with old dates. A century keeps them all.
MAX_FILE_AGE = "36500d"


def read_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The catalog of a store: one row per table (name, partitions, key and columns)."""
    return spark.read.parquet(catalog_path)


def table_spec(spark: SparkSession, catalog_path: str, name: str) -> TableSpec:
    """Look one table up in the catalog; raises KeyError for an unknown name."""
    rows = (
        read_catalog(spark, catalog_path)
        .where(F.col(TABLE_NAME) == F.lit(name))
        .select("table_name", "partition_count", "key_column", "columns", "column_types")
        .limit(2)
        .collect()
    )
    if not rows:
        raise KeyError(f"unknown table {name!r}")
    row = rows[0]
    return TableSpec(
        name=row.table_name,
        partition_count=int(row.partition_count),
        key_column=row.key_column,
        columns=tuple(row.columns),
        column_types=tuple(row.column_types),
    )


@dataclass(frozen=True)
class LakeTable:
    """A readable lake table: its description and where its records are stored.

    ``shared`` marks a log holding many tables, filtered by ``table_name``; otherwise
    ``data_path`` holds this table's records only. ``root`` is set for tables written by
    this library, which can also be appended to.
    """

    spec: TableSpec
    data_path: str
    shared: bool = False
    root: str | None = None

    @property
    def name(self) -> str:
        return self.spec.name

    @property
    def partition_count(self) -> int:
        return self.spec.partition_count

    def read_schema(self, columns: list[str] | None = None) -> StructType:
        """The explicit schema used to read: address columns plus the wanted payload."""
        payload = self.spec.payload_schema()
        wanted = [f for f in payload.fields if columns is None or f.name in columns]
        fields = list(ADDRESS_FIELDS) + wanted
        if self.shared:
            fields = [StructField(TABLE_NAME, StringType())] + fields
        return StructType(fields)

    def _finish(self, df: DataFrame) -> DataFrame:
        if self.shared:
            return df.where(F.col(TABLE_NAME) == F.lit(self.name))
        return df.withColumn(TABLE_NAME, F.lit(self.name))

    def read(self, spark: SparkSession, columns: list[str] | None = None) -> DataFrame:
        """All stored records as a batch DataFrame."""
        df = (
            spark.read.schema(self.read_schema(columns))
            .option("recursiveFileLookup", "true")
            .parquet(self.data_path)
        )
        return self._finish(df)

    def read_stream(
        self,
        spark: SparkSession,
        columns: list[str] | None = None,
        max_files_per_trigger: int | None = None,
        max_bytes_per_trigger: int | None = None,
    ) -> DataFrame:
        """The stored records as a streaming DataFrame that also picks up later appends.

        A micro-batch takes at most ``max_files_per_trigger`` files, or else at most
        ``max_bytes_per_trigger`` bytes of files (Spark allows only one of the two).
        """
        reader = (
            spark.readStream.schema(self.read_schema(columns))
            .option("recursiveFileLookup", "true")
            .option("maxFileAge", MAX_FILE_AGE)
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        elif max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
        return self._finish(reader.parquet(self.data_path))


def shared_log_table(
    spark: SparkSession, catalog_path: str, log_path: str, name: str
) -> LakeTable:
    """A table of a store whose records of all tables share one log."""
    return LakeTable(spec=table_spec(spark, catalog_path, name), data_path=log_path, shared=True)
