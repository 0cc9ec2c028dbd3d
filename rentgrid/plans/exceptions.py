"""Reports that point at what needs a person: rent that is not billed, and dates that fall due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.functions.expressions import KNOWN_FREQUENCIES, date_lit
from rentgrid.operators.charges import charge_classes, charges_with_property, future_rent_steps, latest_amounts
from rentgrid.operators.leases import PAIR, active_pairs
from rentgrid.params import as_date
from rentgrid.plans.rent_roll import units_in_scope
from rentgrid.sources.tables import LeasingTables


def billing_exceptions(t: LeasingTables, D) -> DataFrame:
    """Rent that active leases should pay on D but the rent roll misses, with the reason.

    * no_rent: a lease-unit without any base rent in force (no charge id);
    * empty_rent: a base-rent charge whose amount is missing, zero or negative;
    * unknown_frequency: a charge billed at a frequency that the rent roll counts as 0;
    * no_control: a charge that the rent roll drops, because its item has no charge control at the property.

    One row per rule, lease-unit and charge.  `amount` is the sum of the charge's amounts in force, as billed.
    Charges are joined to their controls from the left, so that a dropped one stays visible.
    """
    D = as_date(D)
    pairs = active_pairs(t, D).select(*PAIR).join(units_in_scope(t).select("unit_id"), "unit_id", "left_semi")
    charges = (charges_with_property(t).where(F.col("terminate_date").isNull() | (F.col("terminate_date") >= date_lit(D)))
               .join(charge_classes(t), ["property_id", "item_id"], "left").join(pairs, PAIR, "left_semi"))
    rows = charges.join(latest_amounts(t.staged_rows("lease_recurring_charge_amounts"), D), "charge_id")
    per_charge = (rows.groupBy(*PAIR, "charge_id", "item_id", "is_rent")
                  .agg(F.sum("amount").alias("amount"), F.bool_or(F.col("amount").isNull() | (F.col("amount") <= 0)).alias("empty"),
                       F.bool_or(~F.col("frequency").isin(list(KNOWN_FREQUENCIES))).alias("unknown")))
    broken = F.array_compact(F.array(F.when(F.col("is_rent") & F.col("empty"), "empty_rent"),
                                     F.when(F.col("is_rent").isNotNull() & F.col("unknown"), "unknown_frequency"),
                                     F.when(F.col("is_rent").isNull(), "no_control")))
    found = per_charge.select(F.explode(broken).alias("rule"), *PAIR, "charge_id", "item_id", "amount")
    unpaid = pairs.join(per_charge.where("is_rent"), PAIR, "left_anti")
    return found.unionByName(unpaid.select(F.lit("no_rent").alias("rule"), *PAIR), allowMissingColumns=True)


def _dated(df: DataFrame, source_id: str, **events: str) -> DataFrame:
    """(lease_id, event, source_id, event_date) for each dated column of df; `events` maps event names to columns."""
    dates = F.array(*[F.struct(F.lit(event).alias("event"), F.col(column).alias("event_date")) for event, column in events.items()])
    return (df.select("lease_id", F.col(source_id).alias("source_id"), F.explode(dates).alias("e"))
            .select("lease_id", "e.event", "source_id", "e.event_date"))


def lease_events(t: LeasingTables, D, index_controls: DataFrame | None = None) -> DataFrame:
    """Dated events of all leases, whenever they fall, from every table that holds one.

    Events are lease_end, move_out, charge_end, rent_step (after D), letter_of_credit, sales_rule_end and, with the
    price-index controls, index_adjustment.  `source_id` is the id of the row that the date comes from: the lease,
    charge, deposit, rule or control.
    """
    charges = t.staged("lease_recurring_charges").select("charge_id", "lease_id", "terminate_date")
    events = [_dated(t.staged("leases"), "lease_id", lease_end="lease_end", move_out="intended_move_out"),
              _dated(charges, "charge_id", charge_end="terminate_date"),
              _dated(future_rent_steps(t, D), "charge_id", rent_step="effective_date"),
              _dated(t.staged("lease_deposits"), "deposit_id", letter_of_credit="letter_of_credit_expiration_date"),
              _dated(t.staged("rent_percentages"), "rule_id", sales_rule_end="overage_end_date")]
    if index_controls is not None:
        live = index_controls.where(F.col("deleted_at").isNull())
        controls = live.select(F.col("id").alias("control_id"), F.col("lease_recurring_charge_id").alias("charge_id"), "next_adjustment_date")
        events.append(_dated(controls.join(charges, "charge_id"), "control_id", index_adjustment="next_adjustment_date"))
    rows = events[0]
    for more in events[1:]:
        rows = rows.unionByName(more)
    return rows.where(F.col("event_date").isNotNull())


def lease_critical_dates(t: LeasingTables, D, until, index_controls: DataFrame | None = None) -> DataFrame:
    """What falls due on leases in force on D after that day and up to `until`, each event once."""
    day: Column = date_lit(as_date(D))
    due = lease_events(t, D, index_controls).where((F.col("event_date") > day) & (F.col("event_date") <= date_lit(as_date(until))))
    return (due.join(active_pairs(t, D).select("lease_id"), "lease_id", "left_semi").distinct()
            .withColumn("days_left", F.datediff("event_date", day)))
