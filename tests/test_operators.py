"""Summaries and keyed operators on small made-up inputs, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F
from feedworks.operators.summaries import count_by, join_groups, shares, top_k, with_reasons
from feedworks.plans import fires as fire_plan


def test_shares_divide_first_and_round_half_up(spark):
    df = spark.createDataFrame([("a",)] * 1 + [("b",)] * 2 + [(None,)] * 5, "k string")
    got = {r.k: (r["count"], r.pct) for r in shares(count_by(df, "k")).collect()}
    assert got == {"a": (1, 12.5), "b": (2, 25.0), None: (5, 62.5)}
    thirds = spark.createDataFrame([("x",), ("y",), ("z",)], "k string")
    assert sorted(r.pct for r in shares(count_by(thirds, "k")).collect()) == [33.33, 33.33, 33.33]


def test_shares_of_empty_input_is_empty(spark):
    empty = spark.createDataFrame([], "k string")
    assert shares(count_by(empty, "k")).collect() == []


def test_top_k_orders_ties_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,), (None,), (3,)], "k int")
    got = top_k(count_by(df, "k"), [F.col("count").desc(), F.col("k").asc_nulls_last()], 3).collect()
    assert [(r.k, r["count"]) for r in got] == [(1, 2), (2, 2), (None, 2)]


def test_with_reasons_lists_rules_in_order(spark):
    df = spark.createDataFrame([(None, -1), (5, -1), (5, 1)], "a int, b int")
    rules = [("a_missing", F.col("a").isNull()), ("b_negative", F.col("b") < 0)]
    got = with_reasons(df, rules).collect()
    assert [(r.a, r.reasons) for r in got] == [(None, ["a_missing", "b_negative"]), (5, ["b_negative"])]


def test_union_of_feeds_refuses_different_columns(spark):
    a = spark.createDataFrame([(1, "x")], "detection_id long, b string")
    b = spark.createDataFrame([(2, "y", 1.0)], "detection_id long, b string, c double")
    try:
        fire_plan.union_feeds(a, b)
    except ValueError as err:
        assert "c" in str(err)
    else:
        raise AssertionError("union of different column sets must fail")


def test_union_of_feeds_matches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id long, b string")
    b = spark.createDataFrame([("y", 2)], "b string, id long")
    assert [tuple(r) for r in fire_plan.union_feeds(a, b).collect()] == [(1, "x"), (2, "y")]


def test_hashed_sample_is_reproducible_and_about_the_right_size(spark):
    df = spark.range(0, 200_000).withColumnRenamed("id", "detection_id")
    one = fire_plan.hashed_sample(df.repartition(7), 0.01, 42)
    two = fire_plan.hashed_sample(df.repartition(3), 0.01, 42)
    n = one.count()
    assert sorted(r[0] for r in one.collect()) == sorted(r[0] for r in two.collect())
    assert abs(n - 2000) < 4 * (200_000 * 0.01 * 0.99) ** 0.5
    other = fire_plan.hashed_sample(df, 0.01, 7)
    assert sorted(r[0] for r in other.collect()) != sorted(r[0] for r in one.collect())


def test_a_hot_key_is_split_when_rows_meet_their_groups(spark, tmp_path):
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        spark.range(400_000).selectExpr("if(id % 3 = 0, 7, id) k", "id * 7919 % 1000003 v").repartition(16).write.parquet(str(tmp_path / "rows"))
        rows = spark.read.parquet(str(tmp_path / "rows"))
        joined = join_groups(rows, rows.groupBy("k").agg(F.count("*").alias("n")), "k").where("(n > 100000) = (k = 7)")
        assert len(joined.collect()) == 400_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
