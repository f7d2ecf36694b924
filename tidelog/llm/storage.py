"""Keeping an intermediate table in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelog.session import new_work_dir


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and return it as read from there.

    Later steps read the files, so a lost executor costs no recomputation and the steps agree
    on the rows even where the input would be split differently.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
