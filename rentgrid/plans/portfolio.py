"""Portfolio analytics over the rent roll: concentration, lease term, expiries, rent levels, vacancy gaps.

Each report starts from the rent roll rows of one as-of run and aggregates
them; property-level totals are aggregated first and joined back, and ranks use
the skew-safe ranking in `rentgrid.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions.expressions import date_lit, percent, safe_ratio
from rentgrid.operators.leases import active_pairs
from rentgrid.operators.ordering import rank_by_value
from rentgrid.params import add_months, as_date
from rentgrid.plans.rent_roll import rent_roll_inputs, summarized_rows
from rentgrid.plans.sales import sales_entries
from rentgrid.sources.tables import LeasingTables

# Accuracy of the percentile sketches: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def leased_rows(t: LeasingTables, D) -> DataFrame:
    """Rent roll rows on D that carry a lease."""
    return summarized_rows(t, rent_roll_inputs(t, D)).where(F.col("lease_id").isNotNull())


def tenant_rent_concentration(t: LeasingTables, D) -> DataFrame:
    """Monthly base rent per primary tenant on D, share of the portfolio's total, and rank."""
    rows = leased_rows(t, D)
    # The portfolio total is an uncorrelated scalar subquery: computed once and used as a value, no join.
    total = rows.agg(F.sum("monthly_rent")).scalar()
    per_tenant = (rows.where(F.col("primary_tenant_id").isNotNull())
                  .groupBy("primary_tenant_id")
                  .agg(F.sum("monthly_rent").alias("monthly_rent"),
                       F.count_distinct("lease_id").alias("leases")))
    names = t.staged("tenants").select(F.col("tenant_id").alias("primary_tenant_id"),
                                       F.col("tenant_name"))
    ranked = rank_by_value(per_tenant, "monthly_rent")
    return (ranked.join(names, "primary_tenant_id", "left")
            .select(F.col("primary_tenant_id").alias("tenant_id"), "tenant_name", "leases",
                    "monthly_rent", percent(F.col("monthly_rent"), total).alias("share_pct"),
                    "rank"))


def weighted_lease_term(t: LeasingTables, D) -> DataFrame:
    """Remaining lease term in years per property, weighted by annual rent and by allocated area."""
    D = as_date(D)
    rows = (leased_rows(t, D).where(F.col("lease_end") > date_lit(D))
            .withColumn("years", F.datediff(F.col("lease_end"), date_lit(D)) / F.lit(365.25)))
    by_rent = F.col("annual_rent") > 0
    by_area = F.col("allocated_area") > 0
    out = (rows.groupBy("property_id")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.sum(F.when(by_rent, F.col("annual_rent") * F.col("years"))).alias("_rent_years"),
                F.sum(F.when(by_rent, F.col("annual_rent"))).alias("_rent"),
                F.sum(F.when(by_area, F.col("allocated_area") * F.col("years"))).alias("_area_years"),
                F.sum(F.when(by_area, F.col("allocated_area"))).alias("_area")))
    return out.select("property_id", "rows",
                      safe_ratio(F.col("_rent_years"), F.col("_rent")).alias("by_rent"),
                      safe_ratio(F.col("_area_years"), F.col("_area")).alias("by_area"))


def expiring_rent_by_year(t: LeasingTables, D) -> DataFrame:
    """Annual base rent and allocated area of active lease-units per property and lease end year."""
    rows = leased_rows(t, D).withColumn("end_year", F.year("lease_end"))
    per_year = (rows.groupBy("property_id", "end_year")
                .agg(F.count(F.lit(1)).alias("lease_units"),
                     F.sum("annual_rent").alias("annual_rent"),
                     F.sum("allocated_area").alias("allocated_area")))
    per_property = rows.groupBy("property_id").agg(F.sum("annual_rent").alias("_total"))
    return (per_year.join(per_property, "property_id")
            .select("property_id", "end_year", "lease_units", "annual_rent", "allocated_area",
                    percent(F.col("annual_rent"), F.col("_total")).alias("rent_share_pct")))


def approx_rent_per_area_quantiles(t: LeasingTables, D, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of annual base rent per square foot per property.

    Percentile sketches are merged map-side, so a property with most of the
    units is not collected into one task.
    """
    rows = leased_rows(t, D).where(F.col("area") > 0)
    return (rows.groupBy("property_id")
            .agg(F.count("annual_rent_per_area").alias("n"),
                 F.percentile_approx("annual_rent_per_area", F.array(F.lit(0.5), F.lit(0.9)),
                                     accuracy).alias("_q"))
            .where(F.col("n") > 0)
            .select("property_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_distinct_tenants(t: LeasingTables, D, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct primary tenants on active lease-units and distinct sales-reporting leases per property."""
    props = t.staged("properties").select("property_id")
    units = t.staged("units").select("unit_id", "property_id")
    tenants = (active_pairs(t, D).select("unit_id", "primary_tenant_id")
               .join(units, "unit_id")
               .groupBy("property_id")
               .agg(F.approx_count_distinct("primary_tenant_id", rsd).alias("tenants")))
    # Distinct reporting leases first: a lease with a large share of all entries becomes one row.
    reporting = (t.live_rows("sales_entry").select("lease_id").distinct()
                 .join(t.staged("leases").select("lease_id", "property_id"), "lease_id")
                 .groupBy("property_id")
                 .agg(F.approx_count_distinct("lease_id", rsd).alias("reporting_leases")))
    return (props.join(tenants, "property_id", "left").join(reporting, "property_id", "left")
            .select("property_id",
                    F.coalesce(F.col("tenants"), F.lit(0)).cast("long").alias("tenants"),
                    F.coalesce(F.col("reporting_leases"), F.lit(0)).cast("long").alias("reporting_leases")))


def occupancy_cost_ratio(t: LeasingTables, D) -> DataFrame:
    """Per lease with a percentage-rent rule: trailing twelve-month sales against annual base rent on D."""
    D = as_date(D)
    start = add_months(D, -12)
    leases = (t.staged("leases").select("lease_id")
              .join(t.staged("rent_percentages").select("lease_id"), "lease_id", "left_semi"))
    sales = (sales_entries(t, (F.col("transaction_date") > date_lit(start))
                           & (F.col("transaction_date") <= date_lit(D)))
             .groupBy("lease_id").agg(F.sum("sales_volume").alias("sales_12m")))
    rent = leased_rows(t, D).groupBy("lease_id").agg(F.sum("annual_rent").alias("annual_rent"))
    zero = F.lit(0.0)
    out = (leases.join(sales, "lease_id", "left").join(rent, "lease_id", "left")
           .select("lease_id", F.coalesce(F.col("sales_12m"), zero).alias("sales_12m"),
                   F.coalesce(F.col("annual_rent"), zero).alias("annual_rent")))
    return out.withColumn("ratio", F.when(F.col("sales_12m") > 0, F.col("annual_rent") / F.col("sales_12m")))


def unit_vacancy_gaps(t: LeasingTables) -> DataFrame:
    """Gaps between successive non-canceled leases of each live unit, in days."""
    leases = (t.staged("leases")
              .where(F.col("lease_status").isNull() | (F.col("lease_status") != F.lit("canceled")))
              .select("lease_id", "lease_start", "lease_end"))
    units = t.staged("units").select("unit_id")
    pairs = (t.staged_rows("lease_units").select("lease_id", "unit_id").distinct()
             .join(units, "unit_id").join(leases, "lease_id"))
    order = Window.partitionBy("unit_id").orderBy("lease_start", "lease_id")
    seq = (pairs.withColumn("prev_lease_id", F.lag("lease_id").over(order))
           .withColumn("prev_end", F.lag("lease_end").over(order)))
    return (seq.where(F.col("prev_lease_id").isNotNull())
            .select("unit_id", "lease_id", "lease_start", "prev_lease_id", "prev_end",
                    (F.datediff(F.col("lease_start"), F.col("prev_end")) - F.lit(1)).cast("long").alias("gap_days")))
