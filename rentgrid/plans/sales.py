"""Tenant-reported sales: monthly totals, re-reported entries, missing-sales checks, forecasts.

`sales_entry` is the largest table and one lease (an anchor tenant) may report
a large share of it.  Every report here filters and projects at the scan,
removes re-delivered copies with a shuffle on the entry id (spread evenly
whatever the lease), and aggregates by lease with map-side partial
aggregation, so the hot lease is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.functions.expressions import date_lit, month_start
from rentgrid.operators.relational import distinct_names
from rentgrid.params import add_months, as_date, select_values
from rentgrid.sources.tables import LeasingTables

SALES_COLUMNS = ["sale_id", "lease_id", "transaction_date", "sales_volume", "created_at"]


def sales_entries(t: LeasingTables, where: Column | None = None) -> DataFrame:
    """Live sales entries, each id once.

    Copies of an id are exact, so the filter is applied before de-duplication
    and reaches the Parquet scan.
    """
    rows = t.staged_rows("sales_entry")
    if where is not None:
        rows = rows.where(where)
    return rows.select(*SALES_COLUMNS).dropDuplicates(["sale_id"])


def monthly_sales_by_lease(t: LeasingTables) -> DataFrame:
    """Reported sales per live lease and calendar month, with the number of entries."""
    leases = t.staged("leases").select("lease_id")
    monthly = (sales_entries(t)
               .groupBy("lease_id", month_start(F.col("transaction_date")).alias("month"))
               .agg(F.sum("sales_volume").alias("sales"), F.count(F.lit(1)).alias("entries")))
    return monthly.join(leases, "lease_id", "left_semi").select("lease_id", "month", "sales", "entries")


def dedupe_sales_entries(t: LeasingTables) -> DataFrame:
    """Sales reported more than once: entries of one lease equal in date and volume.

    A first aggregation only counts rows per (lease, date, volume), a cheap
    map-side-combined count; ids are then collected for the few groups with
    more than one row, picked out by a semi join (NULL volumes match each
    other), so no id list is built for the great majority of single entries.
    """
    keys = ["lease_id", "transaction_date", "sales_volume"]
    rows = t.staged_rows("sales_entry").select(*keys, "sale_id")
    repeated = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select(*[F.col(k).alias(f"_{k}") for k in keys]))
    matched = rows.join(repeated, [rows[k].eqNullSafe(repeated[f"_{k}"]) for k in keys], "left_semi")
    groups = (matched.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("sale_id")).alias("ids")))
    return groups.select(*keys, "ids", "copies", F.size("ids").cast("long").alias("distinct_ids"))


def missing_sales(t: LeasingTables, D, lease_names=None, months: int = 12, include_silent: bool = False,
                  count_once: bool = False) -> DataFrame:
    """Per lease and percentage-rent rule: sales and reporting status for the current and previous months.

    Month k (0..months) is the calendar month of D - k months; sales count from
    D - `months` months to D, so the oldest month is partial.  Sales are
    multiplied by the lease's live unit count and the status reads three spaces
    outside the rule's period, 'CER' with sales, ' * ' without, else 'Not_end'.
    `include_silent` also lists rules whose lease reported nothing in the
    window; `count_once` leaves sales unmultiplied by the unit count.
    """
    D = as_date(D)
    start = add_months(D, -months)
    in_window = (F.col("transaction_date") >= date_lit(start)) & (F.col("transaction_date") <= date_lit(D))
    anchor = month_start(date_lit(D))
    monthly = (sales_entries(t, in_window)
               .withColumn("k", F.months_between(anchor, month_start(F.col("transaction_date"))).cast("int"))
               .groupBy("lease_id")
               .agg(*[F.sum(F.when(F.col("k") == k, F.col("sales_volume"))).alias(f"s{k}")
                      for k in range(months + 1)]))
    units = t.staged("units").select("unit_id", "unit_name", "base_area")
    lease_units = (t.staged_rows("lease_units").select("lease_id", "unit_id").distinct()
                   .join(units, "unit_id")
                   .groupBy("lease_id")
                   .agg(F.count(F.lit(1)).alias("unit_count"),
                        distinct_names("unit_name", "/").alias("units"),
                        F.max("base_area").alias("area")))
    leases = t.staged("leases").where(select_values(F.col("lease_name"), lease_names)).select("lease_id")
    rules = (t.staged("rent_percentages")
             .select("rule_id", "lease_id", "item_id", "overage_start_date", "overage_end_date")
             .join(leases, "lease_id")
             .join(monthly, "lease_id", "left" if include_silent else "inner")
             .join(lease_units, "lease_id", "left"))
    sales_k, status_k = [], []
    for k in range(months + 1):
        day = date_lit(add_months(D, -k))
        s = F.col(f"s{k}") if count_once else F.col(f"s{k}") * F.col("unit_count")
        start_d, end_d = F.col("overage_start_date"), F.col("overage_end_date")
        inside = (day > start_d) & (day <= end_d)
        sales_k.append(s)
        status_k.append(F.when((day <= start_d) | (day > end_d), F.lit("   "))
                        .when(inside & (s > 0), F.lit("CER"))
                        .when(inside & (s.isNull() | (s == 0)), F.lit(" * "))
                        .otherwise(F.lit("Not_end")))
    return rules.select("rule_id", "lease_id", "item_id", "units", "area",
                        F.array(*sales_k).alias("sales"), F.array(*status_k).alias("status"))


def exact_sum(value: Column) -> Column:
    """Sum of money that comes out the same whatever the order of the rows; 0 when there are none."""
    return F.coalesce(F.sum(value.try_cast("decimal(38,6)")).cast("double"), F.lit(0.0))


def sales_restatements(t: LeasingTables, close_after: int = 1) -> DataFrame:
    """Months of tenant sales that changed after they were closed, by entries that came late or were withdrawn.

    Each entry has two times: the day of its sales, which gives the month, and the span in which it was known, from
    its arrival to its deletion.  A month closes `close_after` months after its end.  closed_sales is what was known
    then, current_sales what is known now, and revision their difference in cents.  `has_rule` says that a
    percentage-rent rule of the lease covers the month, so rent already billed may be wrong.

    Rows are reduced by lease and month before any join, and the result doesn't depend on the order of arrival.
    """
    month = month_start(F.col("transaction_date"))
    closed = F.to_timestamp(F.add_months(month, 1 + close_after))
    in_time = F.col("created_at") < closed
    kept = F.col("deleted_at").isNull()
    known_then = in_time & (kept | (F.col("deleted_at") >= closed))
    entries = t.raw("sales_entry").where(kept | known_then).dropDuplicates(["id"])
    volume = F.col("sales_volume")
    months = (entries.groupBy("lease_id", month.alias("month"))
              .agg(exact_sum(F.when(known_then, volume)).alias("closed_sales"), exact_sum(F.when(kept, volume)).alias("current_sales"),
                   F.count_if(kept & ~in_time).alias("late_entries"), F.count_if(known_then & ~kept).alias("withdrawn_entries"))
              .where("late_entries > 0 or withdrawn_entries > 0").join(t.staged("leases").select("lease_id"), "lease_id", "left_semi"))
    covers = (F.col("overage_start_date") <= F.last_day("month")) & (F.col("overage_end_date").isNull() | (F.col("overage_end_date") >= F.col("month")))
    rules = t.staged("rent_percentages").select("lease_id", "overage_start_date", "overage_end_date")
    covered = months.select("lease_id", "month").join(rules, "lease_id").where(covers).select("lease_id", "month").distinct()
    rows = months.join(covered.withColumn("has_rule", F.lit(True)), ["lease_id", "month"], "left")
    return rows.select("lease_id", "month", "closed_sales", "current_sales", F.round(F.col("current_sales") - F.col("closed_sales"), 2).alias("revision"),
                       "late_entries", "withdrawn_entries", F.coalesce("has_rule", F.lit(False)).alias("has_rule"))


# Weight of one year of history against the flat level when estimating a seasonal index:
# an index from y years of data is shrunk toward 1 by y / (y + SEASON_PRIOR_YEARS).
SEASON_PRIOR_YEARS = 2.0


def monthly_sales(t: LeasingTables, before) -> DataFrame:
    """Sales per (lease, month) of live entries dated before `before`, each id once."""
    return (sales_entries(t, F.col("transaction_date") < date_lit(as_date(before)))
            .groupBy("lease_id", month_start(F.col("transaction_date")).alias("month"))
            .agg(F.sum("sales_volume").alias("sales")))


def sales_forecast(t: LeasingTables, origin, horizon: int = 12) -> DataFrame:
    """Forecast monthly sales per lease with a percentage-rent rule for `horizon` months after `origin`'s month.

    History is the complete months before `origin`'s month.  The level is the
    average of the lease's reported months among the last twelve (a lease
    that began reporting recently is not diluted by months before it); it is scaled by the lease's seasonal
    index for the calendar month (the month's average over the history against
    the overall monthly average), shrunk toward 1 by the years of history
    behind it, so short or noisy histories forecast close to the level.
    Months after the lease has ended, or that none of its rules covers, have no
    forecast.  Columns: lease_id, month, forecast_sales, seasonal_index.
    """
    origin = as_date(origin)
    cutoff = origin.replace(day=1)
    first = add_months(cutoff, 1)
    history = monthly_sales(t, cutoff)
    leases = t.staged("leases").select("lease_id", "lease_end")
    rules = t.staged("rent_percentages").select("lease_id", "overage_start_date", "overage_end_date")
    level = (history.groupBy("lease_id")
             .agg(F.avg(F.when(F.col("month") >= date_lit(add_months(cutoff, -12)), F.col("sales"))).alias("level"),
                  F.avg("sales").alias("overall")))
    season = (history.groupBy("lease_id", F.month("month").alias("calendar_month"))
              .agg(F.avg("sales").alias("month_avg"), F.count(F.lit(1)).alias("years")))
    targets = F.array(*[F.lit(add_months(first, k)) for k in range(horizon)])
    def open_in(end: str) -> F.Column:
        return F.col(end).isNull() | (F.col(end) >= F.col("month"))

    started = F.col("overage_start_date").isNull() | (F.col("overage_start_date") <= F.last_day("month"))
    covered = (leases.join(rules, "lease_id").withColumn("month", F.explode(targets))
               .where(open_in("lease_end") & open_in("overage_end_date") & started).select("lease_id", "month").distinct())
    grid = (covered.join(level, "lease_id", "left")
            .withColumn("calendar_month", F.month("month"))
            .join(season, ["lease_id", "calendar_month"], "left"))
    raw = F.when(F.col("overall") > 0, F.col("month_avg") / F.col("overall"))
    weight = F.col("years") / (F.col("years") + F.lit(SEASON_PRIOR_YEARS))
    index = F.coalesce(F.lit(1.0) + (raw - F.lit(1.0)) * weight, F.lit(1.0))
    return grid.select("lease_id", "month",
                       (F.coalesce(F.col("level"), F.lit(0.0)) * index).alias("forecast_sales"),
                       index.alias("seasonal_index"))
