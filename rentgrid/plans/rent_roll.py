"""Rent rolls: who occupies each unit on a date, and at what rent.

`summarized_rent_roll` is the flagship: one row per live unit of a live
property and lease in force on it (or one vacant row), with the unit's area on
the date, its share of the property, the area allocated to each of its leases,
the lease's deposit flags and its normalised base rent and other charges.  The
summaries, footers and increase schedule are aggregations of the same rows.

Plan shape: unit-grain facts (area, share) and pair-grain facts (charges) are
each aggregated before they meet, so no join multiplies rows; property totals
are pre-aggregated and joined back rather than computed by a property-wide
window, since one property may hold a large share of all units.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions.expressions import safe_ratio
from rentgrid.operators.areas import latest_areas, unit_area_as_of, with_area, with_property_share
from rentgrid.operators.charges import (MEASURES, current_charge_amounts, future_rent_steps,
                                        normalised_totals)
from rentgrid.operators.deposits import deposit_facts, flags_from_facts
from rentgrid.operators.leases import PAIR, active_pairs, detailed_active_lease_units
from rentgrid.operators.relational import area_weighted_rate
from rentgrid.params import as_date, select_values
from rentgrid.sources.tables import LeasingTables

ROLL_COLUMNS = [
    "company_id", "property_id", "property_name", "unit_id", "unit_name", "floor_plan", "lease_id",
    "occupancy", "tenant", "lease_start", "lease_end", "area", "allocated_area", "share_pct",
    "allocated_share_pct", "has_deposit", "refundable", "monthly_rent", "monthly_other",
    "annual_rent", "annual_other", "annual_rent_per_area",
]


def units_in_scope(t: LeasingTables, company_id=None, property_names=None, floor_plans=None,
                   unit_classes=None, entities=None) -> DataFrame:
    """Live units of live properties in scope (company, entities, property names), with property columns."""
    props = (t.staged("properties")
             .where(select_values(F.col("company_id"), None if company_id is None else [company_id])
                    & select_values(F.col("entity_id"), entities)
                    & select_values(F.col("property_name"), property_names))
             .select("property_id", "property_name", "company_id"))
    return (t.staged("units")
            .where(select_values(F.col("floor_plan"), floor_plans)
                   & select_values(F.col("unit_class"), unit_classes))
            .join(props, "property_id"))


def tenant_names(t: LeasingTables) -> DataFrame:
    return t.staged("tenants").select(F.col("tenant_id").alias("primary_tenant_id"),
                                      F.col("tenant_name").alias("tenant"))


@dataclass
class RentRollInputs:
    """The shared pieces of one as-of run, so derived reports reuse one plan."""

    units: DataFrame      # unit grain: unit and property columns, area, property_area, share_pct
    active: DataFrame     # pair grain: active lease-units with lease columns
    charges: DataFrame    # current charge amounts on D


def rent_roll_inputs(t: LeasingTables, D, floor_plans=None, month_to_month=None,
                     ignore_end_date: bool = False, company_id=None, property_names=None,
                     unit_classes=None, share_before_class_filter: bool = False) -> RentRollInputs:
    D = as_date(D)
    if share_before_class_filter:
        scoped = units_in_scope(t, company_id, property_names, floor_plans)
    else:
        scoped = units_in_scope(t, company_id, property_names, floor_plans, unit_classes)
    # One unit frame feeds both the unit rows and the property totals, so the two
    # branches share their scans and the area-history aggregation.
    units = with_property_share(with_area(
        scoped.select("unit_id", "property_id", "property_name", "company_id", "unit_name", "floor_plan",
                      "unit_class", "unit_status", "unit_location_id", "base_area"),
        latest_areas(t.staged_rows("unit_square_footage_items"), D)))
    if share_before_class_filter and unit_classes is not None:
        units = units.where(select_values(F.col("unit_class"), unit_classes))
    active = active_pairs(t, D, ignore_end_date, month_to_month)
    return RentRollInputs(units, active, current_charge_amounts(t, D))


def roll_rows(inputs: RentRollInputs) -> DataFrame:
    """Unit x active lease rows (or one vacant row), with lease_count per unit."""
    active = inputs.active.drop("property_id")
    rows = inputs.units.join(active, "unit_id", "left")
    per_unit = Window.partitionBy("unit_id")
    return rows.withColumn("lease_count", F.count("lease_id").over(per_unit))


def _allocated(column: str) -> F.Column:
    return F.when(F.col("lease_count") > 0, F.col(column) / F.col("lease_count")).otherwise(F.col(column))


def summarized_rows(t: LeasingTables, inputs: RentRollInputs) -> DataFrame:
    """Rent roll rows with every column any rent-roll report needs."""
    totals = normalised_totals(inputs.charges)
    flags = deposit_facts(t)
    rows = (roll_rows(inputs)
            .join(totals, PAIR, "left")
            .join(flags, "lease_id", "left")
            .join(tenant_names(t), "primary_tenant_id", "left"))
    occupied = F.col("lease_id").isNotNull()

    def on_lease(c):
        return F.when(occupied, c)

    measures = [on_lease(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in MEASURES]
    has_deposit, refundable = flags_from_facts()
    return rows.select(
        "company_id", "property_id", "property_name", "unit_id", "unit_name", "floor_plan",
        "unit_class", "unit_status", "unit_location_id", "lease_id", "lease_name", "status",
        "primary_tenant_id", "month_to_month",
        F.when(occupied, F.lit("OCCUPIED")).otherwise(F.lit("VACANT")).alias("occupancy"),
        F.when(occupied, F.col("tenant")).alias("tenant"),
        "lease_start", "lease_end", "area", "property_area", "lease_count",
        _allocated("area").alias("allocated_area"), "share_pct",
        _allocated("share_pct").alias("allocated_share_pct"),
        on_lease(has_deposit).alias("has_deposit"), on_lease(refundable).alias("refundable"),
        *measures,
    ).withColumn("annual_rent_per_area",
                 safe_ratio(F.col("annual_rent"), F.col("area"), on_zero=0.0))


def summarized_rent_roll(t: LeasingTables, D, floor_plans=None, month_to_month=None,
                         ignore_end_date: bool = False, company_id=None,
                         property_names=None) -> DataFrame:
    """Flagship rent roll on D: one row per unit and active lease, or per vacant unit."""
    inputs = rent_roll_inputs(t, D, floor_plans, month_to_month, ignore_end_date, company_id,
                              property_names)
    return summarized_rows(t, inputs).select(*ROLL_COLUMNS)


def _unit_grain(rows: DataFrame, inputs: RentRollInputs, extra_keys: list[str]) -> DataFrame:
    """Rent roll rows reduced to one row per unit, with raw charge sums by frequency."""
    raw = (inputs.charges.join(inputs.active.select(*PAIR), PAIR, "left_semi")
           .groupBy("unit_id")
           .agg(*[F.sum(F.when(F.col("frequency") == F.lit(f), F.coalesce(F.col("amount"), F.lit(0.0))))
                  .alias(name) for f, name in
                  (("Monthly", "raw_monthly"), ("Quarterly", "raw_quarterly"), ("Annually", "raw_annual"))]))
    per_unit = (rows.groupBy("unit_id", *extra_keys)
                .agg(F.first("area").alias("area"),
                     F.bool_or(F.col("status") == F.lit("current")).alias("current_lease"),
                     F.sum("monthly_rent").alias("monthly_rent"),
                     F.sum("monthly_other").alias("monthly_other")))
    return per_unit.join(raw, "unit_id", "left")


def rent_roll_unit_summary(t: LeasingTables, D, floor_plans=None, month_to_month=None,
                           ignore_end_date: bool = False) -> DataFrame:
    """Rent roll summarised per (company, property, unit name, floor plan)."""
    inputs = rent_roll_inputs(t, D, floor_plans, month_to_month, ignore_end_date)
    rows = summarized_rows(t, inputs)
    keys = ["company_id", "property_id", "unit_name", "floor_plan"]
    units = _unit_grain(rows, inputs, keys)
    zero = F.lit(0.0)
    return (units.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("units"),
                 F.sum("area").alias("area"),
                 F.sum(F.when(F.col("current_lease") == F.lit(True), F.col("area"))).alias("occupied_area"),
                 *[F.coalesce(F.sum(c), zero).alias(c) for c in
                   ("monthly_rent", "monthly_other", "raw_monthly", "raw_quarterly", "raw_annual")])
            .withColumn("area", F.coalesce(F.col("area"), zero))
            .withColumn("occupied_area", F.coalesce(F.col("occupied_area"), zero))
            .select(*keys, "units", "area", "occupied_area", "monthly_rent", "monthly_other",
                    "raw_monthly", "raw_quarterly", "raw_annual"))


def rent_roll_kpis(t: LeasingTables, D, floor_plans=None, month_to_month=None,
                   ignore_end_date: bool = False) -> DataFrame:
    """Headline rent-roll figures per company: units, areas, occupancy ratio, charge totals."""
    summary = rent_roll_unit_summary(t, D, floor_plans, month_to_month, ignore_end_date)
    sums = ["monthly_rent", "monthly_other", "raw_monthly", "raw_quarterly", "raw_annual"]
    out = (summary.groupBy("company_id")
           .agg(F.sum("units").alias("units"),
                F.sum("area").alias("total_area"),
                F.sum("occupied_area").alias("occupied_area"),
                *[F.sum(c).alias(c) for c in sums]))
    return out.select(
        "company_id", "units", "total_area", "occupied_area",
        (F.col("total_area") - F.col("occupied_area")).alias("vacant_area"),
        safe_ratio(F.col("occupied_area"), F.col("total_area")).alias("occupancy_ratio"),
        *sums)


def rent_roll_property_subtotals(t: LeasingTables, D, floor_plans=None, month_to_month=None,
                                 ignore_end_date: bool = False) -> DataFrame:
    """Per-property footer of the rent roll."""
    rows = summarized_rent_roll(t, D, floor_plans, month_to_month, ignore_end_date)
    zero = F.lit(0.0)
    out = (rows.groupBy("property_id")
           .agg(F.first("property_name").alias("property_name"),
                F.count_distinct("tenant").alias("tenants"),
                F.count_distinct("unit_name").alias("unit_names"),
                F.count_if(F.col("occupancy") == F.lit("VACANT")).alias("vacant_rows"),
                *[F.coalesce(F.sum(m), zero).alias(m) for m in MEASURES],
                area_weighted_rate("annual_rent_per_area", "area").alias("weighted_rent_rate"),
                F.sum("allocated_area").alias("allocated_area"),
                F.sum("allocated_share_pct").alias("allocated_share_pct")))
    return out.select(
        "property_id", "property_name", "tenants", "unit_names", "vacant_rows", *MEASURES,
        "weighted_rent_rate",
        "allocated_area", "allocated_share_pct")


def rent_roll_increases(t: LeasingTables, D, floor_plans=None, month_to_month=None,
                        ignore_end_date: bool = False) -> DataFrame:
    """One row per unit, active lease and future base-rent step, area split across leases and steps."""
    inputs = rent_roll_inputs(t, D, floor_plans, month_to_month, ignore_end_date)
    rows = summarized_rows(t, inputs)
    steps = future_rent_steps(t, D, active=inputs.active)
    joined = rows.join(steps.select(*PAIR, "effective_date", "amount", "step_count"), PAIR, "left")
    per_unit = Window.partitionBy("unit_id")
    joined = joined.withColumn(
        "step_divisor",
        F.greatest(F.coalesce(F.max("step_count").over(per_unit), F.lit(1)), F.lit(1)).cast("long"))
    occupied = F.col("lease_id").isNotNull()
    return joined.select(
        "property_id", "unit_id", "unit_name", "lease_id", "tenant", "area",
        F.when(occupied, F.col("area") / (F.col("lease_count") * F.col("step_divisor")))
        .otherwise(F.col("area")).alias("allocated_area"),
        "step_divisor",
        (F.col("monthly_rent") / F.col("step_divisor")).alias("monthly_rent_share"),
        safe_ratio(F.col("annual_rent"), F.col("area"), on_zero=0.0).alias("current_annual_rate"),
        F.col("effective_date").alias("step_date"),
        F.col("amount").alias("step_amount"))


def property_rent_summary(t: LeasingTables, D, month_to_month=None, statuses=None,
                          floor_plans=None) -> DataFrame:
    """Per property under the detailed rule: units, occupied and vacant units and area, charges by frequency.

    A unit is occupied when a detailed-active lease on it names a live tenant.
    Charges are the billed amounts in force on the occupied units' active pairs.
    """
    D = as_date(D)
    scoped = units_in_scope(t, floor_plans=floor_plans)
    areas = unit_area_as_of(t, D, units=scoped)
    names = scoped.select("unit_id", "property_name")
    pairs = detailed_active_lease_units(t, D, month_to_month, statuses).select(*PAIR)
    leases = t.staged("leases").select("lease_id", "primary_tenant_id")
    tenants = t.staged("tenants").select(F.col("tenant_id").alias("primary_tenant_id"),
                                         F.lit(True).alias("live_tenant"))
    occupied = (pairs.join(leases, "lease_id").join(tenants, "primary_tenant_id", "left")
                .groupBy("unit_id").agg(F.bool_or(F.coalesce(F.col("live_tenant"), F.lit(False))).alias("occupied")))
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    freq_sums = [F.sum(F.when(F.col("frequency") == F.lit(f), amount)).alias(f"charges_{f.lower()}")
                 for f in ("Monthly", "Quarterly", "Annually", "Weekly")]
    charges = (current_charge_amounts(t, D).join(pairs, PAIR, "left_semi")
               .groupBy("unit_id").agg(F.sum("amount").alias("charges"), *freq_sums))
    per_unit = (areas.join(names, "unit_id").join(occupied, "unit_id", "left")
                .join(charges, "unit_id", "left")
                .withColumn("occupied", F.coalesce(F.col("occupied"), F.lit(False))))
    zero = F.lit(0.0)
    occ = F.col("occupied")
    charge_cols = ["charges", "charges_monthly", "charges_quarterly", "charges_annually", "charges_weekly"]
    out = (per_unit.groupBy("property_id")
           .agg(F.first("property_name").alias("property_name"),
                F.count(F.lit(1)).alias("units"),
                F.count_if(occ).alias("occupied_units"),
                F.count_if(~occ).alias("vacant_units"),
                F.coalesce(F.sum("area"), zero).alias("total_area"),
                F.coalesce(F.sum(F.when(occ, F.col("area"))), zero).alias("occupied_area"),
                F.coalesce(F.sum(F.when(~occ, F.col("area"))), zero).alias("vacant_area"),
                *[F.coalesce(F.sum(F.when(occ, F.col(c))), zero).alias(c) for c in charge_cols]))
    return out.select(
        "property_id", "property_name", "units", "occupied_units", "vacant_units", "total_area",
        "occupied_area", "vacant_area",
        safe_ratio(F.col("occupied_units") * F.lit(100.0), F.col("units")).alias("occupied_unit_pct"),
        safe_ratio(F.col("occupied_area") * F.lit(100.0), F.col("total_area")).alias("occupied_area_pct"),
        *charge_cols)


DETAILED_COLUMNS = [
    "property_id", "property_name", "unit_id", "unit_name", "area", "available", "lease_id", "lease_name",
    "start", "lease_end", "tenant", "item_id", "amount", "frequency", "effective_date", "amount_per_area",
    "next_increase", "next_amount", "amount_fix", "invoice_number",
]


def detailed_rent_roll(t: LeasingTables, D, statuses=None, items=None, floor_plans=None, month_to_month=None,
                       deposit_rows: bool = True) -> DataFrame:
    """Row per active unit, detailed-active lease, current charge, later step and invoiced deposit.

    Units are live, of live properties, with status 'active'.  A charge's
    current amounts are those on its latest date by D (ties kept; one-time
    amounts only 1 to 30 days after their date); its later amounts are the
    steps.  As the detailed roll has always done, steps are matched to a
    charge by item (not by charge), `amount_fix` divides the amount by the
    matched step's charge's step count, the start shown is the lease's
    move-in, and invoiced deposits are matched by unit alone so they repeat
    rows; `deposit_rows=False` leaves deposits out.
    """
    D = as_date(D)
    d = F.lit(str(D)).cast("date")
    units = (units_in_scope(t, floor_plans=floor_plans).where(F.col("unit_status") == F.lit("active"))
             .select("unit_id", "property_id", "property_name", "unit_name", "available", "base_area"))
    areas = unit_area_as_of(t, D, units=units).select("unit_id", "area")
    leases = t.staged("leases").select("lease_id", "lease_name", "primary_tenant_id")
    pairs = (detailed_active_lease_units(t, D, month_to_month, statuses)
             .select("lease_id", "unit_id", F.col("shown_start").alias("start"), "lease_end")
             .join(leases, "lease_id")
             .join(tenant_names(t), "primary_tenant_id", "left")
             .drop("primary_tenant_id"))
    charges = (t.staged("lease_recurring_charges")
               .where((F.col("terminate_date").isNull() | (F.col("terminate_date") >= d))
                      & select_values(F.col("item_id"), items))
               .select("charge_id", "lease_id", "unit_id", "item_id"))
    one_time_ok = F.datediff(d, F.col("effective_date")).between(1, 30)
    amounts = (t.staged("lease_recurring_charge_amounts")
               .where((F.col("frequency") != F.lit("One Time")) | ((F.col("frequency") == F.lit("One Time"))
                                                                  & one_time_ok))
               .select("charge_id", "amount", "frequency", "effective_date"))
    full = amounts.join(charges, "charge_id")
    per_charge = Window.partitionBy("charge_id")
    dated = full.withColumn("_current_date",
                            F.max(F.when(F.col("effective_date") <= d, F.col("effective_date"))).over(per_charge))
    current = (dated.where(F.col("effective_date") == F.col("_current_date"))
               .select("lease_id", "unit_id", "item_id", "amount", "frequency", "effective_date").distinct())
    steps = dated.where(F.col("effective_date") > F.col("_current_date"))
    step_counts = steps.groupBy("charge_id").agg(F.count(F.lit(1)).alias("_steps"))
    steps = (steps.join(step_counts, "charge_id")
             .select("lease_id", "unit_id", "item_id", F.col("effective_date").alias("next_increase"),
                     F.col("amount").alias("next_amount"), "_steps"))
    leased = pairs.join(current, ["lease_id", "unit_id"], "left")
    rows = (units.join(areas, "unit_id").join(leased, "unit_id", "left")
            .select("property_id", "property_name", "unit_id", "unit_name", "area", "available", "lease_id",
                    "lease_name", "start", "lease_end", F.coalesce(F.col("tenant"), F.lit("Vacant")).alias("tenant"),
                    "item_id", "amount", "frequency", "effective_date",
                    safe_ratio(F.col("amount"), F.col("area"), on_zero=0.0).alias("amount_per_area"))
            .distinct())
    rows = (rows.join(steps, ["lease_id", "unit_id", "item_id"], "left")
            .withColumn("amount_fix", F.col("amount") / F.coalesce(F.col("_steps"), F.lit(1))))
    if deposit_rows:
        invoices = (t.staged("lease_deposits").where(F.col("invoice_number").isNotNull())
                    .select("unit_id", "invoice_number"))
        rows = rows.join(invoices, "unit_id", "left")
    else:
        rows = rows.withColumn("invoice_number", F.lit(None).cast("string"))
    return rows.select(*DETAILED_COLUMNS)


# Periods per year the detailed roll's totals recognise; other frequencies have no annual amount.
DETAILED_ANNUAL_PERIODS = {"Monthly": 12.0, "Quarterly": 4.0, "Annually": 1.0}


def detailed_rent_roll_totals(t: LeasingTables, D, **kwargs) -> DataFrame:
    """The detailed roll with annual amount and rate, and per (lease name, unit) sums of the allocated amount.

    Deposits are left out: they would repeat each charge in the sums.
    """
    rows = detailed_rent_roll(t, D, **{"deposit_rows": False} | kwargs)
    factor = None
    for freq, periods in DETAILED_ANNUAL_PERIODS.items():
        cond = F.col("frequency") == F.lit(freq)
        factor = F.when(cond, F.lit(periods)) if factor is None else factor.when(cond, F.lit(periods))
    annual = F.col("amount") * factor
    group = Window.partitionBy("lease_name", "unit_id")
    return (rows.withColumn("annual_amount", annual)
            .withColumn("annual_rate", safe_ratio(F.col("annual_amount"), F.col("area"), on_zero=0.0))
            .withColumn("lease_unit_amount_fix", F.sum("amount_fix").over(group))
            .withColumn("lease_unit_annual_fix", F.sum(F.col("amount_fix") * factor).over(group)))


def filter_unit_status(rows: DataFrame, feed: DataFrame, statuses=("active",)) -> DataFrame:
    """Keep rent-roll rows whose unit's feed status is selected, matching units to the feed by name.

    A unit name without a feed row drops.  Property shares were computed
    before this filter, as the reports have always shown them.
    """
    from rentgrid.sources.feeds import status_by_unit_name
    selected = (status_by_unit_name(feed).where(select_values(F.col("feed_status"), list(statuses)))
                .select(F.col("name").alias("unit_name")))
    return rows.join(selected, "unit_name", "left_semi")


def summarized_rent_roll_by_unit_status(t: LeasingTables, D, feed: DataFrame, statuses=("active",),
                                        **kwargs) -> DataFrame:
    """The summarized rent roll restricted to units whose feed status is selected."""
    return filter_unit_status(summarized_rent_roll(t, D, **kwargs), feed, statuses).select(*ROLL_COLUMNS)
