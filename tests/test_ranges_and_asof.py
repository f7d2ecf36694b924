"""Polls of any size, equal shares, and events joined to the latest fact before them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows, spark_rows
from tidelog.operators.asof import latest_before
from tidelog.operators.shares import equal_shares, read_share
from tidelog.plans import alerts, upkeep

ADDRESS = "table_name string, log_partition int, log_offset long"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(upkeep.backfill_shares, upkeep.BACKFILL_SHARES_SQL), (alerts.alert_access_trace, alerts.ALERT_ACCESS_SQL)],
)
def test_job_matches_reference_sql(spark, data_root, which, job, sql):
    folder = f"{data_root}/{which}"
    assert_same_rows(job(spark, folder), folder, sql)


def test_shares_are_even_and_can_be_read_alone(spark):
    draw = random.Random(3)
    sizes = {("big", 0): 900, ("big", 3): 7, ("big", 4): 60, ("tiny", 1): 5}
    rows = [(t, p, o) for (t, p), n in sizes.items() for o in draw.sample(range(5 * n), n)]
    records = spark.createDataFrame(rows, ADDRESS)
    for width in (1, 13, 100_000):
        shares = equal_shares(records, 16, width).cache()
        totals = shares.groupBy("table_name", "worker").agg(F.sum("n_records").alias("n")).collect()
        big = [r.n for r in totals if r.table_name == "big"]
        assert len(big) == 16 and max(big) - min(big) <= 1 and sum(big) == 967
        assert [r.n for r in totals if r.table_name == "tiny"] == [1] * 5
        read = [tuple(r) for w in range(16) for r in read_share(records, shares, "big", w).collect()]
        assert sorted(read) == sorted(r for r in rows if r[0] == "big")
        shares.unpersist()


def test_latest_fact_before_each_event_however_frequent_its_key(spark):
    draw = random.Random(5)
    keys = ["hot"] * 6 + ["a", "b", None]
    facts = [(i, draw.choice(keys), draw.choice([None, *range(60)])) for i in range(300)]
    events = [(i, draw.choice([*keys, "unseen"]), draw.choice([None, *range(-3, 70)])) for i in range(300)]
    expected = {}
    for i, k, t in events:
        earlier = [(ft, n) for n, fk, ft in facts if None not in (k, t, ft) and fk == k and ft <= t]
        expected[i, k, t, max(earlier)[1] if earlier else None] = 1
    schema = "id int, k string, t int"
    facts, events = spark.createDataFrame(facts, schema), spark.createDataFrame(events, schema)
    for ranges in (1, 16):
        got = latest_before(events, facts, by="k", at="t", ties=["id"], num_ranges=ranges)
        assert spark_rows(got.withColumn("fact", F.col("match.id")), ["id", "k", "t", "fact"]) == expected
    assert latest_before(events, facts.limit(0), "k", "t", ["id"]).where("match IS NOT NULL").count() == 0
    assert latest_before(events.limit(0), facts, "k", "t", ["id"]).count() == 0
