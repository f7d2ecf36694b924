"""Mixing sources to target weights.

The words of each source are packed, in a fixed pseudorandom order of documents, into blocks
of fixed length. The mix is a row of slots cut into output shards: each shard draws how many
of its slots each source fills, the slots of a source are numbered through, and a pseudorandom
permutation of the source's block numbers says which block a slot takes. Only then are slots
and blocks joined, by block number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm import measures
from tidelog.llm.selection import ROW_COPY, ROW_ID, with_row_copies
from tidelog.llm.storage import stored
from tidelog.operators.joins import join_small

PERMUTATION_ROUNDS = 20
# Documents that one task orders, and slots that one task makes, at most on average.
PART_ROWS, TASK_SLOTS = 4_000, 250_000


@dataclass(frozen=True)
class MixSettings:
    """``weights`` repeat over the sources in code point order (null last); the mix takes
    ``share`` times all words, and no source more than ``repeats`` times its own."""

    weights: tuple[int, ...] = (5, 2, 1)
    share: float = 1.5
    repeats: int = 2
    block_words: int = 128
    shard_slots: int = 4096
    seed: int = 17


def _before(window: Window) -> Window:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """One row per source: its words, target words, blocks and slots.

    Targets follow the weights up to ``repeats`` times the source's words; what a full source
    leaves is shared again by weight. Sorted by words per weight, the sources that fill up come
    first, so running sums find them without a loop. The windows see one row per source.
    """
    named = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    )
    weights = F.array(*[F.lit(w) for w in settings.weights])
    everything = Window.partitionBy(F.lit(0))
    order = _before(everything.orderBy(F.col("most") / F.col("weight"), "source_no"))
    full = F.col("most") * (F.col("all_weight") - F.col("weight_before")) <= F.col("weight") * (
        F.col("wanted") - F.col("most_before")
    )
    shared = (
        named.withColumn("weight", weights[(F.col("source_no") - 1) % len(settings.weights)])
        .withColumn("most", F.col("source_size") * settings.repeats)
        .withColumn("wanted", F.sum("source_size").over(everything) * settings.share)
        .withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn("most_before", F.coalesce(F.sum("most").over(order), F.lit(0)))
        .withColumn("weight_before", F.coalesce(F.sum("weight").over(order), F.lit(0)))
        .withColumn("full", full)
    )
    left = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(
        F.col("weight") * left / F.greatest(open_weight, F.lit(1))
    )
    return shared.select(
        "source", "source_no", "source_size",
        target.cast("double").alias("target"),
        F.ceil(F.col("source_size") / settings.block_words).alias("blocks"),
    ).withColumn(
        "slots",
        F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size")))
        .otherwise(0).cast("bigint"),
    )


def pack(sizes: DataFrame, sources: DataFrame, settings: MixSettings) -> DataFrame:
    """The piece of every document in every block that it touches.

    Documents of a source are ordered by hash. Running sums are taken within parts of a source
    and then over its parts, so a source that holds most rows is spread over many tasks.
    """
    parts = max(1, sizes.count() // PART_ROWS)
    spread = join_small(
        sizes.where("size > 0"), sources.select("source", "source_no"), ["source"], null_safe=True
    ).withColumn("part", F.pmod(F.xxhash64(ROW_ID, F.lit(settings.seed)), F.lit(parts)))
    spread = spread.select(ROW_ID, ROW_COPY, "size", "source_no", "part")
    starts = (
        spread.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
        .withColumn("part_start", F.coalesce(
            F.sum("part_size").over(_before(Window.partitionBy("source_no").orderBy("part"))), F.lit(0)))
        .drop("part_size")
    )
    inside = _before(Window.partitionBy("source_no", "part").orderBy(ROW_ID, ROW_COPY))
    placed = spread.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, ["source_no", "part"]
    )
    length = F.lit(settings.block_words)
    return (
        placed.withColumn("start", F.col("part_start") + F.col("before"))
        .withColumn("end", F.col("start") + F.col("size"))
        .withColumn("block", F.explode(F.sequence(
            F.floor(F.col("start") / length), F.floor((F.col("end") - 1) / length))))
        .select(
            "source_no", "block", ROW_ID, ROW_COPY,
            (F.greatest("start", F.col("block") * length) - F.col("start")).alias("first_word"),
            (F.least("end", (F.col("block") + 1) * length) - F.greatest("start", F.col("block") * length))
            .alias("words"),
        )
    )


def permuted(index: Column, size: Column, key: Column, rounds: int = PERMUTATION_ROUNDS) -> Column:
    """A pseudorandom permutation of the numbers below ``size``, another for every ``key``.

    Each round pairs numbers by reflection and swaps a pair or not by a hash of its larger
    member, which keeps the map one-to-one for any size.
    """

    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn), size) - at, size)
        flip = F.pmod(F.xxhash64(key, turn, F.greatest(at, other)), F.lit(2)) == 1
        return F.when(flip, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("bigint"), swap)


def draw_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Every slot of the mix: its output shard and the block that fills it.

    Each shard's source counts are a multinomial draw. Summed over all shards a source may come
    out a little over or under its number of slots; the surplus slots then go to the sources
    that lack some, so every source fills exactly its number. Slots are made shard by shard, in
    tasks of bounded size, however many of them one source has.
    """
    spark = sources.sparkSession
    total = sources.agg(F.sum("slots")).first()[0] or 0
    everything = Window.partitionBy(F.lit(0)).orderBy("source_no")
    width = max(1, -(-total // 256))
    ranges = (
        sources.where("slots > 0").withColumn("to_slot", F.sum("slots").over(everything))
        .withColumn("from_slot", F.col("to_slot") - F.col("slots"))
        .withColumn("bin", F.explode(F.sequence(
            F.floor(F.col("from_slot") / width), F.floor((F.col("to_slot") - 1) / width))))
        .select("source_no", "from_slot", "to_slot", "bin")
    )
    tickets = spark.range(total).select(
        F.floor(F.col("id") / settings.shard_slots).alias("output_shard"),
        F.pmod(F.xxhash64("id", F.lit(settings.seed)), F.lit(max(1, total))).alias("ticket"),
    ).withColumn("bin", F.floor(F.col("ticket") / width))
    counts = stored(
        tickets.join(ranges, "bin").where("ticket >= from_slot and ticket < to_slot")
        .groupBy("output_shard", "source_no").agg(F.count("*").alias("drawn")),
        "mix-shard-counts",
    )
    balance = (
        sources.select("source_no", "slots", "blocks")
        .join(counts.groupBy("source_no").agg(F.sum("drawn").alias("drawn_all")), "source_no", "left")
        .na.fill(0, ["drawn_all"])
        .withColumn("surplus", F.greatest(F.col("drawn_all") - F.col("slots"), F.lit(0)))
        .withColumn("lack", F.greatest(F.col("slots") - F.col("drawn_all"), F.lit(0)))
        .withColumn("surplus_before", F.sum("surplus").over(everything) - F.col("surplus"))
        .withColumn("lack_before", F.sum("lack").over(everything) - F.col("lack"))
    )
    numbered = (
        counts.withColumn("first", F.coalesce(
            F.sum("drawn").over(_before(Window.partitionBy("source_no").orderBy("output_shard"))), F.lit(0)))
        .repartition(-(-total // TASK_SLOTS) or 1, "source_no", "output_shard")
        .withColumn("draw", F.explode(F.expr("sequence(first, first + drawn - 1)")))
        .join(balance, "source_no")
    )
    kept = numbered.where("draw < slots").select("output_shard", "source_no", "draw", "blocks")
    moved = numbered.where("draw >= slots").select(
        "output_shard", (F.col("surplus_before") + F.col("draw") - F.col("slots")).alias("number")
    )
    lacking = (
        balance.where("lack > 0").withColumn("draw", F.explode(F.expr("sequence(drawn_all, slots - 1)")))
        .select("source_no", "draw", "blocks",
                (F.col("lack_before") + F.col("draw") - F.col("drawn_all")).alias("number"))
    )
    filled = kept.unionByName(moved.join(lacking, "number").drop("number"))
    return filled.select(
        "output_shard", "source_no",
        F.floor(F.col("draw") / F.col("blocks")).alias("pass"),
        permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.col("source_no")).alias("block"),
    )


def mix_blocks(sizes: DataFrame, settings: MixSettings) -> tuple[DataFrame, DataFrame]:
    """The sources with their targets, and the pieces of documents that make up the mix."""
    sources = stored(source_targets(sizes, settings), "mix-sources")
    pieces = pack(sizes, sources, settings).join(draw_slots(sources, settings), ["source_no", "block"])
    return sources, pieces


def document_words(rows: DataFrame) -> DataFrame:
    """The number of words of every row that ``with_row_copies`` tells apart."""
    counted = rows.select("doc_id", ROW_ID, ROW_COPY, "source", measures.word_count(F.col("text")).alias("size"))
    return stored(counted, "mix-sizes")


def mix_plan(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    Texts without words (null or empty) are never taken; null is a source of its own; repeated
    rows and rows without id count as documents of their own; an empty table gives no rows.
    Reruns agree.
    """
    sizes = document_words(with_row_copies(docs))
    sources, pieces = mix_blocks(sizes, settings)
    taken = pieces.groupBy(ROW_ID, ROW_COPY).agg(F.sum("words").alias("taken"))
    per_source = sources.select("source", "source_size", "target")
    return (
        join_small(sizes, per_source, ["source"], null_safe=True)
        .select("doc_id", ROW_ID, ROW_COPY, "size", "source_size", "target")
        .join(taken, [ROW_ID, ROW_COPY], "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mix_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mix as documents: a row for each pass that takes a document, with the words taken.

    A document taken whole keeps its text; one taken in part keeps the taken words and the
    blanks after them. ``n_chars`` follows the text; other columns are kept, whatever their names.
    Nulls, repeated rows and empty tables are treated as in ``mix_plan``.
    """
    rows = with_row_copies(docs)
    _, pieces = mix_blocks(document_words(rows), settings)
    spans = pieces.groupBy(ROW_ID, ROW_COPY, "pass").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("_mix_spans"),
        F.sum("words").alias("_mix_words"),
    ).drop("pass")
    bits = F.regexp_extract_all("text", F.lit(measures.WORD + r"[\x20\x09-\x0D]*"), F.lit(0))

    def cut(bits: Column) -> Column:
        parts = F.transform("_mix_spans", lambda s: F.slice(
            bits, s["first_word"].cast("int") + 1, s["words"].cast("int")))
        return F.when(F.size(bits) == F.col("_mix_words"), F.col("text")).otherwise(
            F.array_join(F.flatten(parts), ""))

    mixed = rows.join(spans, [ROW_ID, ROW_COPY]).withColumn("text", measures.bind(bits, cut))
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)
