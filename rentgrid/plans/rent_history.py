"""Rent over time: changes of the rent roll, re-letting spreads and straight-line rent.

These reports compare rents of different dates.  Each reads the charge amounts once: the rent roll is evaluated
for several dates in one pass, and a lease's rent on a date of its own comes from an as-of lookup whose date is a
column, not a constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions.expressions import PERIODS_PER_YEAR, annual_factor, date_lit, month_start
from rentgrid.operators.areas import latest_areas, with_area
from rentgrid.operators.charges import classified_charges, latest_amounts
from rentgrid.operators.leases import PAIR, lease_unit_rows, standard_rule
from rentgrid.operators.relational import value_at
from rentgrid.params import as_date
from rentgrid.plans.portfolio import unit_vacancy_gaps
from rentgrid.plans.rent_roll import units_in_scope
from rentgrid.sources.tables import LeasingTables


def rent_rolls_on(t: LeasingTables, dates: list) -> DataFrame:
    """The occupied rows of the rent rolls of several dates, reading each table once.

    One row per date, unit and active lease: as_of, property_id, unit_id, lease_id, allocated_area, annual_rent.
    """
    as_of = F.col("as_of")

    def on_each_date(df: DataFrame) -> DataFrame:
        return df.withColumn("as_of", F.explode(F.array(*[date_lit(d) for d in sorted({as_date(d) for d in dates})])))

    pairs = on_each_date(lease_unit_rows(t)).where(standard_rule(as_of)).select("as_of", *PAIR).distinct()
    units = on_each_date(units_in_scope(t).select("unit_id", "property_id", "base_area"))
    areas = with_area(units, latest_areas(on_each_date(t.staged_rows("unit_square_footage_items")), as_of, keys=["unit_id", "as_of"]), ["unit_id", "as_of"])
    charges = (classified_charges(t).where("is_rent").select("charge_id", *PAIR, "terminate_date"))
    amounts = latest_amounts(on_each_date(t.staged_rows("lease_recurring_charge_amounts")), as_of, ["charge_id", "as_of"])
    rents = (amounts.join(charges, "charge_id").where(F.col("terminate_date").isNull() | (F.col("terminate_date") >= as_of))
             .groupBy("as_of", *PAIR).agg(F.sum(F.coalesce("amount", F.lit(0.0)) * annual_factor("frequency")).alias("annual_rent")))
    rows = areas.join(pairs, ["unit_id", "as_of"]).join(rents, ["as_of", *PAIR], "left")
    leases_on_unit = F.count(F.lit(1)).over(Window.partitionBy("unit_id", "as_of"))
    return rows.select("as_of", "property_id", "unit_id", "lease_id", (F.col("area") / leases_on_unit).alias("allocated_area"),
                       F.coalesce("annual_rent", F.lit(0.0)).alias("annual_rent"))


def rent_roll_changes(t: LeasingTables, before, after) -> DataFrame:
    """How the rent roll moved between two dates: one row per unit and lease on either, with the change of its rent.

    `change` is moved_in or moved_out for a pair on one of the rolls only, else increase, decrease or unchanged.
    An absent rent counts as 0, so the changes add up to the difference of the two rolls' totals.
    """
    before, after = as_date(before), as_date(after)

    def on(day, value: Column) -> Column:
        return F.max(F.when(F.col("as_of") == date_lit(day), value))

    pairs = (rent_rolls_on(t, [before, after]).groupBy("property_id", "unit_id", "lease_id")
             .agg(on(before, F.lit(True)).alias("was"), on(after, F.lit(True)).alias("still"),
                  *[on(day, F.col(column)).alias(f"{name}_{label}") for name, column in (("area", "allocated_area"), ("rent", "annual_rent"))
                    for label, day in (("before", before), ("after", after))]))
    zero = F.lit(0.0)
    change = F.round(F.coalesce("rent_after", zero) - F.coalesce("rent_before", zero), 2)
    label = (F.when(F.col("was").isNull(), "moved_in").when(F.col("still").isNull(), "moved_out")
             .when(F.col("rent_change") > 0, "increase").when(F.col("rent_change") < 0, "decrease").otherwise("unchanged"))
    return pairs.withColumn("rent_change", change).select("property_id", "unit_id", "lease_id", label.alias("change"), "area_before", "area_after",
                                                          "rent_before", "rent_after", "rent_change")


def yearly_rents(t: LeasingTables) -> DataFrame:
    """Base rent a year by charge and date: charge_id, lease_id, unit_id, terminate_date, effective_date, yearly.

    One-time amounts, unknown frequencies and missing amounts don't count.  Of amounts of one charge and date, the
    larger yearly one stays.
    """
    amounts = (t.staged_rows("lease_recurring_charge_amounts")
               .where(F.col("amount").isNotNull() & F.col("frequency").isin(list(PERIODS_PER_YEAR)))
               .groupBy("charge_id", "effective_date").agg(F.max(F.col("amount") * annual_factor("frequency")).alias("yearly")))
    charges = classified_charges(t).where("is_rent").select("charge_id", *PAIR, "terminate_date")
    return amounts.join(charges, "charge_id").select("charge_id", *PAIR, "terminate_date", "effective_date", "yearly")


def releasing_spreads(t: LeasingTables) -> DataFrame:
    """New starting rent against the previous lease's last rent, whenever a unit was let again.

    The old rent is that of the previous lease's charges at its end (at any date, if it has no end), the new one
    that of the new lease's charges at their first amounts.  `renewal` says that the tenant stayed.  Units without
    either rent drop out; spread_pct is NULL unless the old rent is positive.
    """
    rents = yearly_rents(t)
    lets = unit_vacancy_gaps(t)

    def rent(lease: str, at: Column, look: str, name: str) -> DataFrame:
        rows = lets.select("unit_id", "lease_id", F.col(lease).alias("of_lease"), at.alias("at"))
        series = rents.withColumnRenamed("lease_id", "of_lease").drop("terminate_date")
        found = value_at(rows, series, ["of_lease", "unit_id"], ["charge_id"], "at", "effective_date", "yearly", look)
        return found.groupBy("unit_id", "lease_id").agg(F.sum("yearly").alias(name))

    old = rent("prev_lease_id", F.col("prev_end"), "back", "old_rent")
    new = rent("lease_id", F.lit(None).cast("date"), "forward", "new_rent")
    tenants = t.staged("leases").select("lease_id", "primary_tenant_id")
    previous = tenants.select(F.col("lease_id").alias("prev_lease_id"), F.col("primary_tenant_id").alias("prev_tenant_id"))
    rows = lets.join(old, ["unit_id", "lease_id"]).join(new, ["unit_id", "lease_id"]).join(tenants, "lease_id").join(previous, "prev_lease_id")
    return rows.select("unit_id", "lease_id", "prev_lease_id", "gap_days",
                       F.coalesce(F.col("primary_tenant_id") == F.col("prev_tenant_id"), F.lit(False)).alias("renewal"), "old_rent", "new_rent",
                       F.when(F.col("old_rent") > 0, (F.col("new_rent") - F.col("old_rent")) / F.col("old_rent") * 100).alias("spread_pct"))


def straight_line_rent(t: LeasingTables) -> DataFrame:
    """Each lease's base rent spread evenly over the months of its term, with the rent deferred so far.

    Covers leases with a status other than canceled and an end.  A month's contract rent is that in force on its
    last day; both the first and the last month count in full.  Leases that never pay base rent drop out.
    """
    leases = (t.staged("leases").where((F.col("lease_status") != "canceled") & (F.col("lease_end") >= F.col("lease_start")))
              .select("lease_id", month_start(F.col("lease_start")).alias("first"), month_start(F.col("lease_end")).alias("last")))
    every_month = F.expr("INTERVAL 1 MONTH")
    # Each amount holds from its month until the next one's, so a month and charge meet once.
    following = F.lead("from").over(Window.partitionBy("charge_id").orderBy("effective_date"))
    held = yearly_rents(t).withColumn("from", month_start(F.col("effective_date"))).withColumn("next", following).join(leases, "lease_id")
    begin, end = F.greatest("from", "first"), F.least("last", F.add_months("next", -1), month_start(F.col("terminate_date")))
    paid = (held.withColumn("month", F.explode(F.when(begin <= end, F.sequence(begin, end, every_month))))
            .groupBy("lease_id", "month").agg((F.sum("yearly") / 12).alias("contract_rent")))
    paying = paid.where("contract_rent != 0").select("lease_id").distinct()
    months = leases.join(paying, "lease_id", "left_semi").select("lease_id", F.explode(F.sequence("first", "last", every_month)).alias("month"))
    rows = months.join(paid, ["lease_id", "month"], "left").withColumn("contract_rent", F.coalesce("contract_rent", F.lit(0.0)))
    lease = Window.partitionBy("lease_id")
    so_far = lease.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("contract_to_date", F.sum("contract_rent").over(so_far)).withColumn("months", F.count(F.lit(1)).over(so_far))
            .withColumn("straight_rent", F.avg("contract_rent").over(lease)))
    return rows.select("lease_id", "month", "contract_rent", "contract_to_date", "straight_rent",
                       (F.col("straight_rent") * F.col("months") - F.col("contract_to_date")).alias("deferred_rent"))
