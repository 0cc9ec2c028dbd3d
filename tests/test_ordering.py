"""Positions and ranks must hold for inputs large enough that range boundaries come from a sample."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from rentgrid.operators.ordering import positions_within, rank_by_value

ROWS = 300_000


def test_positions_match_a_plain_window(spark):
    rows = spark.range(ROWS).select("id", (F.xxhash64("id") % 3).alias("g"), F.xxhash64("id", F.lit(1)).alias("v"), F.lit("wide").alias("x"))
    got = positions_within(rows, "g", [F.col("v"), F.col("id")], partitions=16)
    plain = F.row_number().over(Window.partitionBy("g").orderBy("v", "id"))
    assert got.withColumn("plain", plain).where("position != plain").count() == 0
    assert got.count() == ROWS


def test_ranks_match_a_plain_window(spark):
    rows = spark.range(ROWS).select("id", (F.xxhash64("id") % 100_000).cast("double").alias("v"))
    got = rank_by_value(rows, "v", partitions=16)
    plain = F.rank().over(Window.orderBy(F.desc("v")))
    assert got.withColumn("plain", plain).where("rank != plain").count() == 0
    assert got.count() == ROWS
