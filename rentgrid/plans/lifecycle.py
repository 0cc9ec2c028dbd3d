"""Lease lifecycle reports: move-ins, move-outs, expirations, lease lists, headers and charge schedules.

These are listings at (lease, unit) grain.  Each starts from the live bridge
rows collapsed to one row per pair, attaches the lease, unit, property and
tenant, and applies its period test; the only aggregates are per-property
area totals (aggregated, then joined back) and per-charge latest dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions.expressions import (LISTED_STATUSES, PERIODS_PER_YEAR, STATUS_LABELS, annual_factor,
                                            date_lit, percent, status_label, yes_no)
from rentgrid.operators.areas import unit_area_as_of
from rentgrid.operators.leases import active_pairs, unit_prior_occupancy
from rentgrid.params import as_date, select_values
from rentgrid.sources.tables import LeasingTables

ALL_STATUSES = tuple(STATUS_LABELS)
# Average month length used for vacancy gaps in months and years.
DAYS_PER_MONTH = 30.44


def lease_unit_pairs(t: LeasingTables) -> DataFrame:
    """Live (lease, unit) pairs of the bridge, one row per pair."""
    return t.staged_rows("lease_units").select("lease_id", "unit_id").distinct()


def _listing_base(t: LeasingTables, statuses, tenant_required: bool, unit_status: str | None) -> DataFrame:
    """Pairs with live lease (status selected), live unit of a live property and the tenant name."""
    leases = (t.staged("leases")
              .where(F.col("lease_status").isNotNull() & select_values(F.col("lease_status"), statuses)))
    units = t.staged("units")
    if unit_status is not None:
        units = units.where(F.col("unit_status") == F.lit(unit_status))
    props = t.staged("properties").select("property_id", "property_name")
    units = units.select("unit_id", "property_id", "unit_name", "city", "base_area").join(props, "property_id")
    tenants = t.staged("tenants").select(F.col("tenant_id").alias("primary_tenant_id"),
                                         F.col("tenant_name").alias("tenant"))
    rows = lease_unit_pairs(t).join(leases.drop("property_id"), "lease_id").join(units, "unit_id")
    return rows.join(tenants, "primary_tenant_id", "inner" if tenant_required else "left")


def move_ins(t: LeasingTables, period_start, period_end, statuses=ALL_STATUSES, area_type: str = "Total",
             ignore_end_date: bool = False) -> DataFrame:
    """Leases moving into units in [period_start, period_end), with area, prior occupancy and vacancy gap."""
    F_, T_ = as_date(period_start), as_date(period_end)
    rows = (_listing_base(t, statuses, tenant_required=True, unit_status="active")
            .where((F.col("move_in") >= date_lit(F_)) & (F.col("move_in") < date_lit(T_))))
    area = unit_area_as_of(t, T_, area_type).select("unit_id", "area")
    prior = unit_prior_occupancy(t, F_, ignore_end_date)
    rows = rows.join(area, "unit_id", "left").join(prior, "unit_id", "left")
    move_in, latest = F.col("move_in"), F.col("latest_end")
    days = (F.when(latest.isNull(), F.datediff(move_in, date_lit(F_)))
            .when((F.col("open_leases") >= 1) | (move_in < latest), F.lit(0))
            .when(move_in > latest, F.datediff(move_in, latest)))
    months = F.round(days / F.lit(DAYS_PER_MONTH), 0).cast("long")
    years = F.round(days / F.lit(DAYS_PER_MONTH) / F.lit(12.0), 2)
    same_day = latest.isNotNull() & (F.col("open_leases") < 1) & (move_in == latest)
    return rows.select(
        "lease_id", "unit_id", "property_id", "lease_name", F.col("lease_status").alias("status"), "tenant",
        "unit_name", "move_in", "area", "prior_status", latest.alias("previous_lease_end"),
        F.when(same_day, F.lit(None).cast("long")).otherwise(months).alias("gap_months"),
        F.when(same_day, F.lit(0.0)).otherwise(years).alias("gap_years"))


def move_outs(t: LeasingTables, period_start, period_end, statuses=ALL_STATUSES, area_type: str = "Total",
              ignore_end_date: bool = False) -> DataFrame:
    """Leases moving out of units in [period_start, period_end), judged on actual, intended and end dates.

    Some date is before the period end and some date, possibly another, is on
    or after its start (NULL dates ignored); with `ignore_end_date` the lease
    end is left out of the test.
    """
    F_, T_ = as_date(period_start), as_date(period_end)
    dates = [F.col("actual_move_out"), F.col("intended_move_out")]
    if not ignore_end_date:
        dates.append(F.col("lease_end"))
    rows = (_listing_base(t, statuses, tenant_required=True, unit_status="active")
            .where((F.least(*dates) < date_lit(T_)) & (F.greatest(*dates) >= date_lit(F_))))
    area = unit_area_as_of(t, T_, area_type).select("unit_id", "area")
    return (rows.join(area, "unit_id", "left")
            .select("lease_id", "unit_id", "property_id", "lease_name", F.col("lease_status").alias("status"),
                    "tenant", "unit_name", "area", "actual_move_out", "intended_move_out", "lease_end",
                    "reason_for_termination"))


def move_kpis(moves: DataFrame, date_col, year: int) -> DataFrame:
    """Distinct lease names, rows dated in `year` and all rows of a move report."""
    return moves.agg(F.count_distinct("lease_name").alias("lease_names"),
                     F.count_if(F.year(date_col) == year).alias("rows_in_year"),
                     F.count(F.lit(1)).alias("rows"))


def move_in_kpis(t: LeasingTables, period_start, period_end) -> DataFrame:
    moves = move_ins(t, period_start, period_end)
    return move_kpis(moves, F.col("move_in"), as_date(period_start).year)


def move_out_kpis(t: LeasingTables, period_start, period_end) -> DataFrame:
    """Move-out date is the later of actual and intended move-out (NULLs ignored)."""
    moves = move_outs(t, period_start, period_end)
    moved = F.greatest(F.col("actual_move_out"), F.col("intended_move_out"))
    return move_kpis(moves, moved, as_date(period_start).year)


def lease_expirations(t: LeasingTables, range_start, range_end, statuses=LISTED_STATUSES) -> DataFrame:
    """Non-canceled lease-units ending in [range_start, range_end], with base area as a share of the property."""
    F_, T_ = as_date(range_start), as_date(range_end)
    rows = (_listing_base(t, statuses, tenant_required=False, unit_status=None)
            .where((F.col("lease_end") >= date_lit(F_)) & (F.col("lease_end") <= date_lit(T_))))
    totals = (t.staged("units").groupBy("property_id").agg(F.sum("base_area").alias("property_base_area")))
    return (rows.join(totals, "property_id", "left")
            .select("lease_id", "unit_id", "property_id", "lease_name", "tenant", "unit_name", "lease_end",
                    F.year("lease_end").alias("end_year"), F.col("base_area"),
                    percent(F.col("base_area"), F.col("property_base_area")).alias("area_pct")))


def expiration_schedule(t: LeasingTables, range_start, range_end, statuses=LISTED_STATUSES) -> DataFrame:
    """Expiring base area per end year and property, with its share of the property's base area."""
    rows = lease_expirations(t, range_start, range_end, statuses)
    names = t.staged("properties").select("property_id", "property_name")
    return (rows.groupBy("end_year", "property_id")
            .agg(F.count(F.lit(1)).alias("lease_units"), F.sum("base_area").alias("expiring_area"),
                 F.sum("area_pct").alias("expiring_pct"))
            .join(names, "property_id", "left")
            .select("end_year", "property_id", "property_name", "lease_units", "expiring_area", "expiring_pct"))


def lease_list(t: LeasingTables, statuses=LISTED_STATUSES) -> DataFrame:
    """Non-canceled lease-units with tenant, city and base area."""
    rows = _listing_base(t, statuses, tenant_required=True, unit_status=None)
    return rows.select("lease_id", "unit_id", "property_id", "lease_name", F.col("lease_status").alias("status"),
                       "lease_start", "lease_end", "tenant", "property_name", "unit_name", "city", "base_area")


def lease_list_kpis(t: LeasingTables, statuses=LISTED_STATUSES) -> DataFrame:
    """Distinct properties, tenants and units, and distinct lease names per status, over the lease list."""
    rows = lease_list(t, statuses)
    per_status = [F.count_distinct(F.when(F.col("status") == F.lit(s), F.col("lease_name"))).alias(f"{s}_leases")
                  for s in LISTED_STATUSES]
    return rows.agg(F.count_distinct("property_name").alias("properties"),
                    F.count_distinct("tenant").alias("tenants"),
                    F.count_distinct("unit_name").alias("units"), *per_status)


def lease_headers(t: LeasingTables) -> DataFrame:
    """Lease header for abstracts: dates and status with the primary tenant's name, email and balance."""
    props = t.staged("properties").select("property_id")
    tenants = t.staged("tenants").select(F.col("tenant_id").alias("primary_tenant_id"),
                                         F.col("tenant_name").alias("tenant"), "email", "balance")
    return (t.staged("leases").join(props, "property_id").join(tenants, "primary_tenant_id")
            .select("lease_id", "lease_name", "property_id", "lease_start", "lease_end", "move_in",
                    status_label("lease_status").alias("status_label"),
                    yes_no(F.col("month_to_month")).alias("month_to_month_label"),
                    "tenant", "email", "balance"))


def charge_schedule(t: LeasingTables, D, ignore_end_date: bool = False, month_to_month=None,
                    statuses=None, keep_without_charges: bool = True) -> DataFrame:
    """Every amount of every charge on active lease-units, labelled by timeline, with rates per base area.

    `keep_without_charges` keeps a lease-unit without amounts as one row with
    NULL charge columns (the extended abstract drops them).
    """
    D = as_date(D)
    d = date_lit(D)
    active = active_pairs(t, D, ignore_end_date, month_to_month, statuses).select("lease_id", "unit_id")
    charges = t.staged("lease_recurring_charges").select("charge_id", "lease_id", "unit_id", "item_id")
    amounts = t.staged("lease_recurring_charge_amounts").select("amount_id", "charge_id", "amount", "frequency",
                                                                "effective_date")
    per_charge = Window.partitionBy("charge_id")
    labelled = (amounts.join(charges, "charge_id")
                .withColumn("_current", F.max(F.when(F.col("effective_date") <= d, F.col("effective_date")))
                            .over(per_charge))
                .withColumn("label", F.when(F.col("effective_date") > d, F.lit("Future"))
                            .when(F.col("effective_date") == F.col("_current"), F.lit("Current"))
                            .otherwise(F.lit("Historical"))))
    how = "left" if keep_without_charges else "inner"
    rows = active.join(labelled, ["lease_id", "unit_id"], how)
    units = t.staged("units").select("unit_id", "base_area")
    rows = rows.join(units, "unit_id", "left")
    freq = F.col("frequency")
    annual = F.col("amount") * annual_factor("frequency", unknown=1.0)
    known_periodic = freq.isin(list(PERIODS_PER_YEAR))
    monthly = F.when(known_periodic, annual / F.lit(12.0)).otherwise(F.col("amount"))
    rounded = F.round(F.col("base_area"), 0)
    divisor = F.when(rounded.isNull() | (rounded == 0), F.lit(1.0)).otherwise(rounded)
    return rows.select("lease_id", "unit_id", "charge_id", "amount_id", "item_id", "amount", "frequency",
                       "effective_date", "label", annual.alias("annual_amount"), monthly.alias("monthly_amount"),
                       (annual / divisor).alias("annual_per_area"), (monthly / divisor).alias("monthly_per_area"))


def letters_of_credit(t: LeasingTables) -> DataFrame:
    """Letters of credit held as deposits of live, non-canceled leases."""
    leases = (t.staged("leases")
              .where(F.col("lease_status").isNotNull() & (F.col("lease_status") != F.lit("canceled")))
              .select("lease_id"))
    attachment = F.col("letter_of_credit_attachment")
    return (t.staged("lease_deposits").where(F.col("letter_of_credit_amount").isNotNull())
            .join(leases, "lease_id")
            .select("deposit_id", "lease_id", "deposit_type",
                    F.col("letter_of_credit_bank").alias("bank"),
                    F.col("letter_of_credit_amount").alias("amount"),
                    F.col("letter_of_credit_expiration_date").alias("expiration_date"),
                    (attachment.isNotNull() & (F.trim(attachment) != F.lit(""))).alias("has_attachment")))

