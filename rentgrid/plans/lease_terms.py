"""Lease terms kept in tables beyond the core twelve: late fees, clauses, insurance, recoveries,
utilities and consumer-price-index adjustments.

Each function takes the core tables plus the extra tables as DataFrames read
with `read_optional`; rows with `deleted_at` set are dropped (or, with an
as-of date, kept when deleted on or after it).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentgrid.functions.expressions import date_lit
from rentgrid.params import as_date, month_to_month_filter, select_values
from rentgrid.sources.schemas import OPTIONAL_SCHEMAS
from rentgrid.sources.tables import LeasingTables, as_it_stood, live_as_of


def read_optional(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read an extra table `<location>/<name>.parquet` with its declared schema."""
    return spark.read.schema(OPTIONAL_SCHEMAS[name]).parquet(os.path.join(location, f"{name}.parquet"))


def _live(df: DataFrame, as_of=None) -> DataFrame:
    rows = df.where(F.col("deleted_at").isNull()) if as_of is None else live_as_of(df, as_date(as_of))
    return rows.dropDuplicates(["id"])


def _scoped_leases(t: LeasingTables) -> DataFrame:
    props = t.staged("properties").select("property_id", "property_name")
    return t.staged("leases").join(props, "property_id")


def _landed(spark: SparkSession, location: str, name: str, stood) -> DataFrame:
    rows = spark.read.parquet(os.path.join(location, f"{name}.parquet"))
    return rows if stood is None else as_it_stood(rows, stood)


def landed_late_charges(spark: SparkSession, location: str, stood=None) -> tuple[DataFrame, DataFrame]:
    """Late-fee policies, and their steps taken out of the list that each policy carries; as they stood on a day, if given."""
    policies = _landed(spark, location, "lease_late_charges", stood)
    steps = policies.select(F.col("id").alias("lease_late_charge_id"), F.explode("steps").alias("step"))
    return policies.drop("steps"), steps.select("lease_late_charge_id", "step.*")


def landed_cpi(spark: SparkSession, location: str, stood=None) -> tuple[DataFrame, DataFrame]:
    """Price-index controls, and the adjustments taken out of the list that each control carries; as they stood on a day, if given."""
    controls = _landed(spark, location, "lease_recurring_charge_cpi_controls", stood)
    history = controls.where(F.col("deleted_at").isNull()).select(F.col("lease_recurring_charge_id").alias("recurring_charge_id"), F.explode("history").alias("event"))
    return controls.drop("history"), history.select("recurring_charge_id", "event.*")


def late_charge_terms(t: LeasingTables, late_charges: DataFrame, steps: DataFrame, as_of=None) -> DataFrame:
    """Late-fee policy steps per lease: grace days, `frequency: repeat` text, flat amount or else percentage.

    With `as_of`, policies and steps deleted on or after that date still show.
    """
    policies = (_live(late_charges, as_of)
                .select(F.col("id").alias("policy_id"), "description", "minimum_lease_balance",
                        "suppress_charge_under", "lease_id", "process_by")
                .join(_scoped_leases(t).select("lease_id"), "lease_id"))
    step_rows = _live(steps, as_of).select(
        F.col("id").alias("step_id"), F.col("lease_late_charge_id").alias("policy_id"), "late_charge_type",
        "grace_days", F.concat(F.col("frequency"), F.lit(": "), F.col("repeat_factor").cast("string")).alias("repeat"),
        "calculation_type", F.coalesce(F.col("flat_amount"), F.col("percentage")).alias("amount"))
    return policies.join(step_rows, "policy_id", "left")


def lease_clauses(t: LeasingTables, options: DataFrame, as_of=None) -> DataFrame:
    """All lease clauses with their own unit, dates and note."""
    units = t.staged("units").select("unit_id", "unit_name")
    return (_live(options, as_of)
            .select(F.col("id").alias("clause_id"), F.col("leaseId").alias("lease_id"), "unit_id",
                    F.col("lease_category").alias("category"), "notification_date", "expiration_date",
                    "description", "note", "sent")
            .join(_scoped_leases(t).select("lease_id", "lease_name"), "lease_id")
            .join(units, "unit_id"))


def expiring_clauses(t: LeasingTables, options: DataFrame, period_start, period_end, statuses=None) -> DataFrame:
    """Clauses expiring strictly inside (period_start, period_end); the unit shown is the lease's smallest unit name."""
    F_, T_ = as_date(period_start), as_date(period_end)
    units = t.staged("units").select("unit_id", "unit_name")
    smallest = (t.staged_rows("lease_units").select("lease_id", "unit_id").join(units, "unit_id")
                .groupBy("lease_id").agg(F.min("unit_name").alias("unit_name")))
    leases = (_scoped_leases(t).where(select_values(F.col("lease_status"), statuses))
              .select("lease_id", "lease_name", "lease_status", "property_name"))
    return (_live(options)
            .where((F.col("expiration_date") > date_lit(F_)) & (F.col("expiration_date") < date_lit(T_)))
            .select(F.col("id").alias("clause_id"), F.col("leaseId").alias("lease_id"),
                    F.col("lease_category").alias("category"), "notification_date", "expiration_date", "description")
            .join(leases, "lease_id").join(smallest, "lease_id", "left"))


def insurance_policies(t: LeasingTables, insurances: DataFrame, period_start, period_end, statuses=None,
                       types=None, ignore_range: bool = False) -> DataFrame:
    """Tenant insurance policies per lease unit expiring in [period_start, period_end] (or all with `ignore_range`)."""
    F_, T_ = as_date(period_start), as_date(period_end)
    policies = _live(insurances).where(select_values(F.col("insurance_type"), types))
    if not ignore_range:
        policies = policies.where(F.col("expiration_date").between(date_lit(F_), date_lit(T_)))
    units = t.staged("units").select("unit_id", "unit_name")
    pairs = t.staged_rows("lease_units").select("lease_id", "unit_id").distinct().join(units, "unit_id")
    leases = (_scoped_leases(t).where(select_values(F.col("lease_status"), statuses))
              .select("lease_id", "lease_name", "lease_status", "property_name"))
    return (policies.select(F.col("id").alias("insurance_id"), "lease_id", "insurance_type", "company",
                            "policy_number", "effective_date", "expiration_date", "insurance_value",
                            "notification_date")
            .join(leases, "lease_id").join(pairs, "lease_id"))


def insurance_lapses(t: LeasingTables, insurances: DataFrame, range_start, range_end) -> DataFrame:
    """Periods within [range_start, range_end] in which a lease ran without any insurance in force.

    One row per lease, not canceled, and uncovered stretch of days: lease_id, tenant_id, lapse_start, lapse_end, days.
    A policy without a start or an end is open on that side; so is a lease without an end.  Policies are put in order
    of their start; a lapse lies between the latest end so far and the next start.
    """
    first, last = date_lit(as_date(range_start)), date_lit(as_date(range_end))
    held = (t.staged("leases").where(F.col("lease_status").isNotNull() & (F.col("lease_status") != "canceled"))
            .select("lease_id", "primary_tenant_id", F.greatest("lease_start", first).alias("held_from"), F.least("lease_end", last).alias("held_to"))
            .where("held_from <= held_to"))
    policies = _live(insurances).select("lease_id", F.coalesce("effective_date", first).alias("from"), F.coalesce("expiration_date", last).alias("to"))
    covered = policies.where(F.col("from") <= F.col("to")).join(held, "lease_id")
    # A policy that starts after the lease's last day closes the last stretch.
    day_after = F.date_add("held_to", 1)
    covered = covered.unionByName(held.select("*", day_after.alias("from"), day_after.alias("to")))
    before = Window.partitionBy("lease_id").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest(F.date_add(F.max("to").over(before), 1), F.col("held_from"))
    rows = covered.withColumn("lapse_start", begin).withColumn("lapse_end", F.least(F.date_sub("from", 1), F.col("held_to")))
    return (rows.where("lapse_start <= lapse_end")
            .select("lease_id", F.col("primary_tenant_id").alias("tenant_id"), "lapse_start", "lapse_end",
                    (F.datediff("lapse_end", "lapse_start") + 1).alias("days")))


def insurance_types(t: LeasingTables, insurances: DataFrame, period_start, period_end, statuses=None) -> DataFrame:
    """Insurance types expiring in the range (whether or not the policy report ignores the range)."""
    rows = insurance_policies(t, insurances, period_start, period_end, statuses)
    return rows.select("insurance_type").distinct()


def money_text(x) -> F.Column:
    """Amount as currency text, for example $1,234.50."""
    return F.concat(F.lit("$"), F.format_number(x, 2))


def recovery_terms(t: LeasingTables, controls: DataFrame, categories: DataFrame, month_to_month=None) -> DataFrame:
    """Charges under an expense-recovery control with a base year, base amount or manual percentage."""
    ctl = _live(controls).select(F.col("id").alias("recovery_control_id"), F.col("name").alias("control_name"),
                                 "calculation_control_base_amount", "calculation_control_base_year")
    cats = (_live(categories).select(F.col("lease_recovery_control_id").alias("recovery_control_id"),
                                     "manual_percent"))
    leases = (_scoped_leases(t).where(month_to_month_filter(F.col("month_to_month"), month_to_month))
              .select("lease_id", "lease_name", "property_name", "month_to_month"))
    charges = t.staged("lease_recurring_charges").select("charge_id", "lease_id", "item_id", "recovery_control_id")
    rows = charges.join(leases, "lease_id").join(ctl, "recovery_control_id").join(cats, "recovery_control_id", "left")
    return (rows.where(F.col("calculation_control_base_year").isNotNull()
                       | F.col("calculation_control_base_amount").isNotNull()
                       | F.col("manual_percent").isNotNull())
            .select("lease_id", "lease_name", "property_name", "charge_id", "item_id", "recovery_control_id",
                    "control_name", "calculation_control_base_year",
                    F.when(F.col("calculation_control_base_amount").isNotNull(),
                           money_text(F.col("calculation_control_base_amount"))).alias("base_amount_text"),
                    "calculation_control_base_amount", "manual_percent"))


def lease_utilities(t: LeasingTables, utilities: DataFrame, month_to_month=None) -> DataFrame:
    """Utilities per lease and unit."""
    leases = (_scoped_leases(t).where(month_to_month_filter(F.col("month_to_month"), month_to_month))
              .select("lease_id", "lease_name"))
    pairs = t.staged_rows("lease_units").select("lease_id", "unit_id").distinct()
    units = t.staged("units").select("unit_id", "unit_name")
    util = _live(utilities).select(F.col("id").alias("utility_id"), "unit_id", F.col("name").alias("utility_name"),
                                   F.col("description").alias("utility_description"))
    return pairs.join(leases, "lease_id").join(units, "unit_id").join(util, "unit_id")


CHARGES_DETAIL = T.StructType([T.StructField("newChargeAmount", T.StringType()),
                               T.StructField("previousChargeAmount", T.StringType()),
                               T.StructField("finalAdjustmentAmount", T.StringType())])
CALCULATION_DETAILS = T.StructType([T.StructField("currentCPIDate", T.StringType()),
                                    T.StructField("previousCPIDate", T.StringType())])


def cpi_adjustments(t: LeasingTables, cpi_controls: DataFrame, cpi_history: DataFrame, D, statuses=None,
                    items=None, month_to_month: bool | None = None, live_only: bool = False) -> DataFrame:
    """Latest price-index adjustment per indexed charge: old and new amount, index, area, floor, change.

    The newest history row per charge is kept (ties all kept); charges without
    history drop.  Charges terminated before D show as well if their lease is of
    the chosen `month_to_month` kind (any, by default), as the report has always
    had it; `live_only` leaves them out and applies the choice to every charge.
    change_pct = adjustment / previous amount.
    """
    d = date_lit(as_date(D))
    leases = (_scoped_leases(t).where(select_values(F.col("lease_status"), statuses))
              .select("lease_id", "lease_name", "property_name", "primary_tenant_id", month_to_month_filter(F.col("month_to_month"), month_to_month).alias("chosen")))
    tenants = t.staged("tenants").select(F.col("tenant_id").alias("primary_tenant_id"), "tenant_name")
    units = t.staged("units").select("unit_id", "unit_name")
    charges = t.staged("lease_recurring_charges").where(select_values(F.col("item_id"), items))
    running = F.col("terminate_date").isNull() | (F.col("terminate_date") >= d)
    controls = _live(cpi_controls).select(F.col("lease_recurring_charge_id").alias("charge_id"),
                                          F.col("next_adjustment_date").alias("next_cpi_date"), "index_1", "area_1",
                                          "floor_percent")
    history = (_live(cpi_history).where(F.col("created_at").isNotNull())
               .select(F.col("recurring_charge_id").alias("charge_id"), F.col("created_at").alias("adjusted_at"),
                       F.from_json("charges_detail", CHARGES_DETAIL).alias("c"),
                       F.from_json("calculation_details", CALCULATION_DETAILS).alias("k")))
    newest = Window.partitionBy("charge_id")
    history = (history.withColumn("_latest", F.max("adjusted_at").over(newest))
               .where(F.col("adjusted_at") == F.col("_latest")).drop("_latest"))
    new_amount = F.round(F.col("c.newChargeAmount").try_cast("decimal(12,4)"), 2).cast("decimal(10,2)")
    previous = F.round(F.col("c.previousChargeAmount").try_cast("decimal(12,4)"), 2).cast("decimal(10,2)")
    adjustment = F.col("c.finalAdjustmentAmount").try_cast("double")
    rows = (charges.select("charge_id", "lease_id", "unit_id", "item_id", "terminate_date")
            .join(controls, "charge_id").join(history, "charge_id")
            .join(leases, "lease_id").where(running & F.col("chosen") if live_only else running | F.col("chosen")).join(tenants, "primary_tenant_id").join(units, "unit_id"))
    return rows.select(
        "charge_id", "lease_id", "lease_name", "tenant_name", "property_name", "unit_name", "item_id", "adjusted_at",
        new_amount.alias("new_amount"), previous.alias("previous_amount"), adjustment.alias("adjustment"),
        F.try_to_timestamp(F.col("k.currentCPIDate")).alias("current_cpi_date"),
        F.try_to_timestamp(F.col("k.previousCPIDate")).alias("previous_cpi_date"),
        "next_cpi_date", "index_1", "area_1", "floor_percent",
        F.try_divide(adjustment, previous.cast("double")).alias("change_pct"))
