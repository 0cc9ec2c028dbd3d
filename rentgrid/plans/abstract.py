"""Lease abstracts: one nested record per lease.

An abstract gathers a lease's header with lists of its charges, deposits and,
when those tables are landed, late-fee terms, clauses, recoveries and
utilities, plus the deposit feed's paid amount and balance.  Each child is
aggregated to one list per lease (sorted, so a record is deterministic) before
it is joined to the header, so no child multiplies another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.operators.leases import active_pairs
from rentgrid.plans.deposits import lease_deposit_list
from rentgrid.plans.lifecycle import charge_schedule, lease_headers
from rentgrid.sources.tables import LeasingTables


def lookup_all(child: DataFrame, key: str, fields: list[str], name: str) -> DataFrame:
    """All rows of `child` per key as a sorted list of structs (the lists are per lease, so bounded)."""
    return child.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def lease_abstract(t: LeasingTables, D, refunds: DataFrame | None = None, totals_feed: DataFrame | None = None,
                   children: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per lease with an active lease-unit on D: header plus lists of its parts.

    `children` maps extra list names (for example `late_terms`, `clauses`,
    `recoveries`, `utilities`) to DataFrames keyed by lease_id.
    """
    charges = charge_schedule(t, D, keep_without_charges=False)
    active = active_pairs(t, D).select("lease_id")
    header = lease_headers(t).join(active, "lease_id", "left_semi")
    charge_list = lookup_all(
        charges, "lease_id",
        ["unit_id", "item_id", "effective_date", "amount", "frequency", "label", "annual_amount", "monthly_amount",
         "annual_per_area", "monthly_per_area", "charge_id", "amount_id"], "charges")
    deposits = lease_deposit_list(t, refunds)
    deposit_list = lookup_all(deposits, "lease_id",
                              ["deposit_id", "unit_name", "deposit_type", "refundable", "invoice_number",
                               "refunded_amount"], "deposits")
    out = header.join(charge_list, "lease_id", "left").join(deposit_list, "lease_id", "left")
    for name, child in (children or {}).items():
        fields = [c for c in child.columns if c != "lease_id"]
        out = out.join(lookup_all(child, "lease_id", fields, name), "lease_id", "left")
    if totals_feed is not None:
        feed = (totals_feed.groupBy(F.col("leaseId").alias("lease_id"))
                .agg(F.sum("amountPaid").alias("deposit_paid"), F.sum("balance").alias("deposit_balance")))
        out = out.join(feed, "lease_id", "left")
    else:
        out = (out.withColumn("deposit_paid", F.lit(None).cast("double"))
               .withColumn("deposit_balance", F.lit(None).cast("double")))
    return out


def abstract_children(t: LeasingTables, late_charges: DataFrame | None = None, late_steps: DataFrame | None = None,
                      options: DataFrame | None = None, recovery_controls: DataFrame | None = None,
                      recovery_categories: DataFrame | None = None, utilities: DataFrame | None = None,
                      deleted_as_of=None) -> dict[str, DataFrame]:
    """Child lists for `lease_abstract` from the extra tables that are landed.

    With `deleted_as_of`, late-fee terms and clauses deleted on or after that
    date are still listed, so an abstract shows the lease as it stood then.
    """
    from rentgrid.plans import lease_terms

    children: dict[str, DataFrame] = {}
    if late_charges is not None and late_steps is not None:
        children["late_terms"] = (lease_terms.late_charge_terms(t, late_charges, late_steps, as_of=deleted_as_of)
                                  .drop("description", "minimum_lease_balance", "suppress_charge_under"))
    if options is not None:
        children["clauses"] = (lease_terms.lease_clauses(t, options, as_of=deleted_as_of)
                               .select("lease_id", "clause_id", "category", "expiration_date", "unit_name", "note"))
    if recovery_controls is not None and recovery_categories is not None:
        children["recoveries"] = (lease_terms.recovery_terms(t, recovery_controls, recovery_categories)
                                  .select("lease_id", "charge_id", "item_id", "control_name",
                                          "calculation_control_base_year", "base_amount_text", "manual_percent"))
    if utilities is not None:
        children["utilities"] = (lease_terms.lease_utilities(t, utilities)
                                 .select("lease_id", "unit_name", "utility_name", "utility_description"))
    return children
