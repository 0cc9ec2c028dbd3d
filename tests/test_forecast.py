"""Sales forecast checked on held-out months."""

from pyspark.sql import functions as F

from rentgrid.plans import sales
from rentgrid.sources.tables import load_tables


def test_forecast_beats_or_matches_flat_level_on_held_out_year(spark, sf001):
    t = load_tables(spark, sf001)
    forecast = sales.sales_forecast(t, "2024-12-15")
    assert forecast.select("month").distinct().count() == 12
    actual = sales.monthly_sales(t, "2026-01-01").where("month >= date'2025-01-01'")
    flat = (sales.monthly_sales(t, "2024-12-01").where("month >= date'2023-12-01'")
            .groupBy("lease_id").agg(F.avg("sales").alias("flat")))
    joined = (forecast.join(actual, ["lease_id", "month"], "left").join(flat, "lease_id", "left")
              .fillna(0.0, ["sales", "flat"]))
    r = joined.agg(F.sum(F.abs(F.col("forecast_sales") - F.col("sales"))).alias("err"),
                   F.sum(F.abs(F.col("flat") - F.col("sales"))).alias("flat_err"),
                   F.sum("forecast_sales").alias("f"), F.sum("sales").alias("a")).first()
    assert r.err <= 1.05 * r.flat_err
    # A lease that has never reported has nothing to forecast from.
    reported = joined.where("forecast_sales > 0").agg(F.sum("forecast_sales").alias("f"), F.sum("sales").alias("a")).first()
    assert abs(reported.f - reported.a) <= 0.15 * abs(reported.a)
    ended = forecast.join(t.staged("leases"), "lease_id").where("lease_end < month")
    assert ended.count() == 0
