"""The corpus pipeline on small made-up tables, with null and repeated ids and clashing columns."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidelog.llm import decontamination, mixing, pitman_yor, sharding

NAMES = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper".split()
CLASHING = "copy long, pass string, text_hash long, mix_spans long, item long, rows long, n long"


def sentence(rng, n):
    return " ".join(rng.choice(NAMES) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels that tell junk from prose, and one test item."""
    rng = random.Random(2)
    where = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, i % 2, None) for i in range(60)] + [(None, 1, None), (3, None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    items = [(1, sentence(rng, 40)), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return where, items[0][1]


def table(spark, rows):
    """Documents of (doc_id, text), with columns named like those that operators use inside."""
    return spark.createDataFrame(
        [(i, text, "en", "s", len(text or ""), 1, "a", 2, 3, 4, 5, 6) for i, text in rows],
        f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}",
    )


def test_junk_is_dropped_by_row_not_by_id(spark, folder):
    rng = random.Random(11)
    rows = [(i, sentence(rng, 60) if i % 2 else "$$$ &&& " * rng.randint(9, 30)) for i in range(60)]
    good, junk = sentence(rng, 60), "$$$ &&& " * 20
    odd = [(100, good), (100, junk), (None, good + " a"), (None, junk), (None, good + " b")]
    docs = table(spark, rows + odd)
    kept = corpus_pipeline.keep_good(spark, docs, folder[0])
    assert kept.columns == docs.columns
    want = [rows[i] for i in range(1, 60, 2)] + [odd[0], odd[2], odd[4]]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(want)


def test_one_copy_of_every_text_stays(spark, folder):
    rng = random.Random(12)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (4, None), (5, ""), (6, b + " end")]
    docs = table(spark, rows)
    kept = corpus_pipeline.keep_one_copy(spark, docs, folder[0])
    found = Counter((r.text or "").removesuffix(" end") for r in kept.collect())
    assert kept.columns == docs.columns and found == {a: 1, b: 1, c: 1, d: 1, "": 2}


def test_leaks_are_dropped_by_row_not_by_id(spark, folder):
    rng = random.Random(13)
    clean, other = sentence(rng, 80), sentence(rng, 80)
    leak = f"{sentence(rng, 20)} {folder[1]} {sentence(rng, 20)}"
    rows = [(1, clean), (1, leak), (None, leak), (None, other), (2, None), (3, leak)]
    kept = corpus_pipeline.drop_leaks(spark, table(spark, rows), folder[0])
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([rows[0], rows[3], rows[4]])


def test_ids_that_are_null_stay_null(spark, folder):
    rng = random.Random(16)
    rows = [(None if i == 7 else 2**60 + i, sentence(rng, 60)) for i in range(20)]
    scored = pitman_yor.score_texts(table(spark, rows), F.lit(True)).collect()
    assert Counter(r.doc_id for r in scored) == Counter(i for i, _ in rows)
    items = spark.createDataFrame([(None, rows[7][1]), (5, rows[3][1])], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, rows), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(None, None), (2**60 + 3, 5)}


def test_mix_takes_rows_without_an_id_of_their_own(spark):
    rng = random.Random(14)
    rows = [(None if i % 3 == 0 else i // 2, sentence(rng, 50 + i)) for i in range(40)]
    docs = table(spark, rows + rows[:2])
    # One source of which all words are wanted twice.
    settings = mixing.MixSettings(share=2.0, block_words=10, shard_slots=16)
    plan = mixing.mix_plan(docs, settings).collect()
    assert len(plan) == 42 and sum(r.taken for r in plan) == pytest.approx(2 * sum(r["size"] for r in plan), rel=0.01)
    mixed = mixing.mix_documents(docs, settings)
    assert mixed.columns == docs.columns
    texts = Counter(r.text for r in mixed.collect())
    whole = Counter(text for _, text in rows + rows[:2])
    assert sum(texts[text] >= 2 * n - 1 for text, n in whole.items()) == len(whole)
    assert {r["pass"] for r in mixed.collect()} == {"a"}


def test_a_later_run_edits_the_slot_map(spark, tmp_path):
    rng = random.Random(15)
    rows = [(i, sentence(rng, rng.randint(5, 60))) for i in range(3000)]
    where = str(tmp_path / "map")

    def placed(rows):
        found = sharding.shard_documents(table(spark, rows), 4, where).select("text", "shard", "n_chars").collect()
        return {r.text: r.shard for r in found}, sharding.load_map(spark, where)

    first, before = placed(rows)
    again, same = placed(rows)
    assert again == first and same == before
    grown = [*rows, *[(5000 + i, sentence(rng, 300)) for i in range(40)]]
    later, after = placed(grown)
    assert after.version == before.version + 1
    assert sum(later[text] != shard for text, shard in first.items()) < 0.2 * len(first)
    sizes = Counter()
    for text, shard in later.items():
        sizes[shard] += len(text) + 1
    assert max(sizes.values()) - min(sizes.values()) <= 0.02 * sum(sizes.values()) / 4


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = table(spark, [(1, "x")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder[0])
        assert result.count() == 0 and set(docs.columns) <= set(result.columns)
