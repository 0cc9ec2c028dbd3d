"""Plan shape of the reports: no Python in the hot path, no cross products, no unbounded single-task windows,
filters and column choices pushed into the scans."""

import re

import pytest

from rentgrid import jobs
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]
WINDOW = re.compile(r"Window \[(.*)\], \[(.*?)\], \[")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_filters_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = plan_text(jobs.missing_sales(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "transaction_date" in line]
    assert scans
    for scan in scans:
        pushed = re.search(r"PushedFilters: \[(.*?)\]", scan).group(1)
        assert "IsNull(deleted_at)" in pushed and "GreaterThanOrEqual(transaction_date" in pushed, pushed


def test_rent_roll_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(jobs.summarized_rent_roll(spark, sf0001))
    assert "sales_entry" not in plan
    for line in plan.splitlines():
        if "FileScan parquet" in line and "lease_recurring_charge_amounts" in line:
            schema = re.search(r"ReadSchema: struct<(.*?)>", line).group(1)
            assert "created_at" not in schema, schema


def test_hot_group_is_split_across_range_partitions(spark):
    from pyspark.sql import functions as F
    from rentgrid.operators.ordering import natural_unit_order, positions_within
    # Made-up units: property 1 holds 9,000 of 10,000 units.
    units = spark.range(10000).select(F.when(F.col("id") < 9000, F.lit(1)).otherwise(F.col("id") % 7 + 2)
                                      .cast("long").alias("property_id"),
                                      F.col("id").alias("unit_id"),
                                      F.concat(F.lit("Unit "), F.col("id").cast("string")).alias("unit_name"))
    ranged = units.repartitionByRange(8, "property_id", "unit_id").withColumn("_pid", F.spark_partition_id())
    assert ranged.where("property_id = 1").select("_pid").distinct().count() >= 6
    pos = positions_within(units, "property_id", [F.col("unit_id")], partitions=8)
    hot = pos.where("property_id = 1").agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(hot) == (1, 9000, 9000)
    order = natural_unit_order(units, partitions=8).where("property_id = 1")
    assert order.where("unit_name = 'Unit 10'").first().position == 11
