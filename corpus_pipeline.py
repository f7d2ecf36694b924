"""Preparing a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

``STAGES`` lists the steps in order. Each is a function of (spark, docs, folder of tables) that
returns a DataFrame; ``run`` writes each step's result and gives it to the next step.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import classifier, decontamination, mixing, near_copies, sharding
from tidelog.llm.selection import as_documents, one_of_equal_rows, with_row_ids, without_rows
from tidelog.llm.storage import stored
from tidelog.session import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on all labels, rejects.

    Labels of an id that several rows share are not learned from. Null texts count as empty.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = with_row_ids(docs)
    scored = classifier.score_quality(as_documents(rows), labels, F.lit(True))
    return without_rows(rows, scored.where("predicted = 0")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every class of near copies.

    Different texts under one id are judged apart; of rows equal in id and text one stays.
    """
    rows = with_row_ids(docs)
    classes = near_copies.join_similar(as_documents(rows))
    return one_of_equal_rows(without_rows(rows, classes.where("doc_id <> class_id"))).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item; null and empty texts stay."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = with_row_ids(docs)
    return without_rows(rows, decontamination.find_leaks(as_documents(rows), items)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document can come twice, or in part.

    Texts without words are never taken.
    """
    return mixing.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its shard; shards are nearly equal in size.

    Each corpus has a slot map of its own, which later runs edit.
    """
    corpus = hashlib.sha256(sf_dir.encode()).hexdigest()[:12]
    return sharding.shard_documents(docs, map_folder=f"{checkpoint_root(spark)}/tidelog/corpus-slots-{corpus}")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
