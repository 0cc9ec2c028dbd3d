"""General relational helpers and the budget export layout."""

import csv
import glob
import os

from pyspark.sql import functions as F

from rentgrid.operators import relational
from rentgrid.sources.tables import load_tables


def test_lookup_first_and_all(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    other = spark.createDataFrame([(1, 5, "b"), (1, 2, "a"), (2, 9, "z")], "k long, o long, v string")
    got = {r.k: r.v for r in relational.lookup_first(left, other, ["k"], ["o"], ["v"]).collect()}
    assert got == {1: "a", 2: "z", 3: None}
    text = {r.k: r.vs for r in relational.lookup_all(left, other, ["k"], ["v"], "vs", sep=", ").collect()}
    assert text == {1: "a, b", 2: "z", 3: None}


def test_distinct_names_and_pivot(spark):
    df = spark.createDataFrame([(1, "B", 1, 2.0), (1, "A", 2, 3.0), (1, "B", 1, 4.0), (2, None, 3, 1.0)],
                               "k long, n string, p int, v double")
    names = {r.k: r.n for r in df.groupBy("k").agg(relational.distinct_names("n").alias("n")).collect()}
    assert names == {1: "A/B", 2: None}
    piv = {r.k: (r.p1, r.p2, r.p3) for r in relational.pivot_periods(df, ["k"], "p", "v", [1, 2, 3], ["p1", "p2", "p3"]).collect()}
    assert piv == {1: (6.0, 3.0, 0.0), 2: (0.0, 0.0, 1.0)}


def test_subtotals_levels_add_up(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 4.0)], "p string, u string, v double")
    rows = {(r.p, r.u, r.level): r.v for r in relational.subtotals(df, ["p", "u"], ["v"]).collect()}
    assert rows[(None, None, 0)] == 7.0 and rows[("a", None, 1)] == 3.0 and rows[("b", "x", 2)] == 4.0


def test_area_weighted_rate(spark):
    df = spark.createDataFrame([(10.0, 100.0), (20.0, 300.0), (None, 50.0)], "r double, a double")
    assert df.agg(relational.area_weighted_rate("r", "a").alias("w")).first().w == 17.5


def test_period_helpers_and_order(spark):
    import datetime as dt
    from rentgrid.functions.expressions import any_date_in_period, in_period, period_label
    df = spark.createDataFrame([(dt.date(2025, 1, 1), None, dt.date(2024, 12, 1)), (dt.date(2025, 7, 1), None, None)],
                               "a date, b date, c date")
    got = df.select(in_period(F.col("a"), "2025-01-01", "2025-07-01", "left").alias("x"),
                    any_date_in_period([F.col("a"), F.col("b"), F.col("c")], "2025-01-01", "2025-07-01").alias("y"),
                    period_label(F.col("a")).alias("l")).collect()
    assert [(r.x, r.y, r.l) for r in got] == [(True, True, "Jan, 25"), (False, False, "Jul, 25")]
    names = spark.createDataFrame([("Unit 10",), ("Unit 2",), (None,)], "n string")
    assert [r.n for r in relational.order_report(names, ["n"], natural=["n"]).collect()] == ["Unit 2", "Unit 10", None]


def test_pick_list_variants(spark, sf0001):
    from rentgrid.plans import pick_lists
    t = load_tables(spark, sf0001)
    assert pick_lists.lease_names(t, "all").count() >= pick_lists.lease_names(t, "charges").count()
    assert pick_lists.lease_names(t, "deposits").count() > 0
    assert pick_lists.lease_statuses(t, with_end_only=True).count() <= pick_lists.lease_statuses(t).count()
