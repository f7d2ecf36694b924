"""Telling rows apart, and dropping some of them without shuffling the texts of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.storage import stored
from tidelog.operators.joins import join_small

# Columns that these functions add; documents must not have columns of these names.
ROW_ID, ROW_COPY, SHARED = "_row_id", "_row_copy", "_row_id_shared"
_MARK = "_is_dropped"


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row_id``, a number that rows share only if id and text are equal.

    It is the ``doc_id`` where no other row has it. Rows whose id is null or repeated get a hash
    of id and text instead, and ``_row_id_shared`` is true for them.
    """
    repeated = stored(
        docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("rows"))
        .where("rows > 1").select("doc_id", F.lit(True).alias(_MARK)),
        "repeated-ids",
    )
    shared = F.col("doc_id").isNull() | F.col(_MARK).isNotNull()
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    return (
        join_small(docs, repeated, ["doc_id"], "left")
        .withColumn(SHARED, shared)
        .withColumn(ROW_ID, F.when(F.col(SHARED), hashed).otherwise(F.col("doc_id")))
        .select(*docs.columns, ROW_ID, SHARED)
    )


def with_row_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row_id`` and ``_row_copy``, which together are unique.

    Only rows of null or repeated ids are shuffled. Rows equal in id, text and source may trade
    numbers when this is worked out again.
    """
    marked = with_row_ids(docs)
    columns = [*docs.columns, ROW_ID]
    number = F.row_number().over(Window.partitionBy(ROW_ID).orderBy("source"))
    single = marked.where(~F.col(SHARED)).select(*columns, F.lit(1).alias(ROW_COPY))
    return single.unionByName(marked.where(SHARED).select(*columns, number.alias(ROW_COPY)))


def without_rows(marked: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``marked`` whose ``_row_id`` is not among the ``doc_id`` of ``dropped``."""
    ids = stored(dropped.select(F.col("doc_id").alias(ROW_ID), F.lit(True).alias(_MARK)).distinct(), "dropped-rows")
    return join_small(marked, ids, [ROW_ID], "left").where(F.col(_MARK).isNull()).select(*marked.columns)


def one_of_equal_rows(marked: DataFrame) -> DataFrame:
    """``marked`` with one row for each ``_row_id``; only rows of null or repeated ids are compared."""
    single = marked.where(~F.col(SHARED))
    return single.unionByName(marked.where(SHARED).dropDuplicates([ROW_ID]))


def as_documents(marked: DataFrame) -> DataFrame:
    """``text`` under the row's own id as ``doc_id``, as operators on documents take them."""
    return marked.select(F.col(ROW_ID).alias("doc_id"), "text")
