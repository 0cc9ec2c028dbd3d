"""Recurring charges: the amounts in force on a date, their class and normalised totals.

A recurring charge sits on a (lease, unit) and an item; its amounts are
effective-dated.  The property's charge controls say which items are base rent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions.expressions import ONE_TIME, annual_factor, date_lit, monthly_factor
from rentgrid.operators.leases import PAIR, active_lease_units
from rentgrid.params import as_date, select_values
from rentgrid.sources.tables import LeasingTables


def charge_classes(t: LeasingTables) -> DataFrame:
    """(property_id, item_id, is_rent): an item is base rent at a property if any live control says so.

    Aggregated from the control rows directly (copies do not change the answer),
    one row per (property, item).
    """
    return (t.staged_rows("property_charge_controls")
            .groupBy("property_id", "item_id")
            .agg(F.bool_or(F.coalesce(F.col("base_rent"), F.lit(False))).alias("is_rent")))


def charges_with_property(t: LeasingTables) -> DataFrame:
    """Live charges with their unit's property."""
    units = t.staged("units").select("unit_id", "property_id")
    return (t.staged("lease_recurring_charges")
            .select("charge_id", "lease_id", "unit_id", "item_id", "recovery_control_id", "terminate_date")
            .join(units, "unit_id"))


def classified_charges(t: LeasingTables) -> DataFrame:
    """Live charges whose item has a control at the unit's property, with is_rent."""
    return charges_with_property(t).join(charge_classes(t), ["property_id", "item_id"])


def valid_amount(D) -> "F.Column":
    """An amount may be in force on D: dated by D; a one-time amount only 1 to 30 days after its date."""
    d = date_lit(D)
    freq = F.col("frequency")
    age = F.datediff(d, F.col("effective_date"))
    return ((F.col("effective_date") <= d) & freq.isNotNull()
            & ((freq != F.lit(ONE_TIME)) | age.between(1, 30)))


def latest_amounts(amounts: DataFrame, D, keys: list[str] = ["charge_id"]) -> DataFrame:
    """The valid amounts on each charge's latest date by D, ties included; equal amounts and frequencies are one row.

    With a date column for D, `keys` names it too.  The window and the de-duplication share one shuffle.
    """
    rows = amounts.where(valid_amount(D)).select(*keys, "amount", "frequency", "effective_date")
    return (rows.withColumn("latest_date", F.max("effective_date").over(Window.partitionBy(*keys)))
            .where(F.col("effective_date") == F.col("latest_date")).drop("latest_date")
            .dropDuplicates([*keys, "amount", "frequency"]))


def current_charge_amounts(t: LeasingTables, D, items=None) -> DataFrame:
    """Amounts in force per charge on D, classed as base rent or other.

    Candidates are valid amounts of charges not terminated before D; per charge
    those on the latest candidate date are kept, ties included, and candidates
    equal in amount and frequency are one row.
    """
    D = as_date(D)
    charges = (classified_charges(t)
               .where((F.col("terminate_date").isNull() | (F.col("terminate_date") >= date_lit(D)))
                      & select_values(F.col("item_id"), items)))
    return (latest_amounts(t.staged_rows("lease_recurring_charge_amounts"), D).join(charges, "charge_id")
            .select("charge_id", "lease_id", "unit_id", "property_id", "item_id", "amount",
                    "frequency", "effective_date", "is_rent"))


def normalised_totals(charges: DataFrame, keys=PAIR) -> DataFrame:
    """Monthly and annual base rent and other charges per key; NULL amounts count as 0."""
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    rent = F.col("is_rent")
    zero = F.lit(0.0)
    return (charges.groupBy(*keys)
            .agg(F.sum(F.when(rent, amount * monthly_factor("frequency")).otherwise(zero)).alias("monthly_rent"),
                 F.sum(F.when(~rent, amount * monthly_factor("frequency")).otherwise(zero)).alias("monthly_other"),
                 F.sum(F.when(rent, amount * annual_factor("frequency")).otherwise(zero)).alias("annual_rent"),
                 F.sum(F.when(~rent, amount * annual_factor("frequency")).otherwise(zero)).alias("annual_other")))


MEASURES = ["monthly_rent", "monthly_other", "annual_rent", "annual_other"]


def normalised_lease_unit_charges(t: LeasingTables, D, active: DataFrame | None = None,
                                  charges: DataFrame | None = None) -> DataFrame:
    """Per active lease-unit on D: monthly and annual base rent and other charges (0 without charges)."""
    if active is None:
        active = active_lease_units(t, D)
    if charges is None:
        charges = current_charge_amounts(t, D)
    totals = normalised_totals(charges)
    return (active.select(*PAIR).join(totals, PAIR, "left")
            .select(*PAIR, *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES]))


def future_rent_steps(t: LeasingTables, D, active: DataFrame | None = None) -> DataFrame:
    """Base-rent amounts taking effect after D on active lease-units, with steps per lease-unit."""
    D = as_date(D)
    d = date_lit(D)
    if active is None:
        active = active_lease_units(t, D)
    charges = (classified_charges(t)
               .where(F.col("is_rent") & (F.col("terminate_date").isNull() | (F.col("terminate_date") > d))))
    amounts = (t.staged_rows("lease_recurring_charge_amounts")
               .where((F.col("effective_date") > d) & F.col("frequency").isNotNull()
                      & (F.col("frequency") != F.lit(ONE_TIME)))
               .select("charge_id", "effective_date", "amount", "frequency")
               .dropDuplicates(["charge_id", "effective_date", "amount", "frequency"]))
    steps = (amounts.join(charges.select("charge_id", "lease_id", "unit_id"), "charge_id")
             .join(active.select(*PAIR), PAIR, "left_semi"))
    return (steps.withColumn("step_count", F.count(F.lit(1)).over(Window.partitionBy(*PAIR)))
            .select(*PAIR, "charge_id", "effective_date", "amount", "frequency", "step_count"))
