"""The packaged jobs of this subpackage, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import alignment, classifier, decontamination, extraction, language, mixing, near_copies
from tidelog.llm import passages, phrases, pitman_yor, rules, secrets, sharding


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document: a checksum of its id, so it never changes."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, by a word model learned from four folds of five."""
    scored = pitman_yor.score_texts(_table(spark, folder, "documents"), fold(5) != 1)
    return scored.select(
        "doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place there; shard sizes in bytes are near equal."""
    placed = sharding.place_records(_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot", "map_version",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two folds of three."""
    scored = classifier.score_quality(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"), fold(3) != 1
    )
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return mixing.mix_plan(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, votes of the quality rules, and the verdict on every document."""
    return rules.judge_quality(_table(spark, folder, "documents"))


def language_names(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learned from two folds of three."""
    named = language.name_languages(_table(spark, folder, "documents"), fold(3) != 1)
    return named.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_copies.join_similar(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages repeated across documents, and which of them to remove."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, whole or edited."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = extraction.extract_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each general kind, and where all of them lie."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    general = [rule.kind for rule in secrets.GENERAL_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kinds: list[str]) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(kinds))

    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in general]
    base = of(general)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def token_alignment(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    ``vocabularies`` is the folder of the vocabulary files; TOKENIZER_DIR names it by default.
    """
    where = vocabularies or os.environ["TOKENIZER_DIR"]
    first, second = (
        alignment.VocabularyFile.read(f"{where}/{name}") for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
    )
    return alignment.align_tokens(_table(spark, folder, "documents"), first, second)


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))
