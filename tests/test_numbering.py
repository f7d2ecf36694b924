"""Numbering within groups against a plain window, on small rows with odd cases."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from rowcompare import spark_rows
from tidelog.operators.numbering import first_n_within, number_within


def test_numbering_matches_row_number_with_hot_and_null_groups(spark):
    # One hot group holding most rows, a null group, ties in the order, and tiny groups.
    rows = [("hot", i // 3, f"r{i}") for i in range(3000)]
    rows += [(None, i, f"n{i}") for i in range(40)]
    rows += [(f"g{i}", 5, f"s{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "g string, o int, payload string")
    got = number_within(df, ["g"], ["o"], "rn", num_ranges=16)
    assert got.count() == df.count()
    # Dense per group.
    dense = got.groupBy("g").agg(F.count("*").alias("n"), F.max("rn").alias("mx"),
                                 F.count_distinct("rn").alias("d"))
    assert dense.where("n != mx OR n != d").count() == 0
    # Same (group, order value) -> same set of numbers as a plain window over that order.
    w = Window.partitionBy("g").orderBy("o")
    expected = df.withColumn("rn", F.row_number().over(w))
    cols = ["g", "o", "rn"]
    got_sets = spark_rows(got.groupBy("g", "o").agg(F.sort_array(F.collect_list("rn")).alias("rn")), cols)
    exp_sets = spark_rows(expected.groupBy("g", "o").agg(F.sort_array(F.collect_list("rn")).alias("rn")), cols)
    assert got_sets == exp_sets


def test_first_n_within_limits_each_group(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(100)], "g int, o int")
    got = first_n_within(df, ["g"], ["o"], 5)
    assert got.groupBy("g").count().where("count != 5").count() == 0
    assert got.where("rank > 5").count() == 0
