"""Which leases are in force on which units.

Two rules decide whether a (lease, unit) pair is active on an as-of date:

* the standard rule of the rent rolls, occupancy and abstracts
  (`active_lease_units`): not canceled, moved into the unit by the date, and
  not yet ended (open end, end after the date, or month-to-month and not yet
  terminated);
* the detailed rule of the detailed rent roll (`detailed_active_lease_units`):
  started and not ended by dates alone, or month-to-month and `current`, with
  no regard to cancellation, unit move-in or termination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.functions.expressions import date_lit
from rentgrid.params import as_date, month_to_month_filter, select_values
from rentgrid.sources.tables import LeasingTables

PAIR = ["lease_id", "unit_id"]


def lease_unit_rows(t: LeasingTables) -> DataFrame:
    """Live lease_units rows with their live lease's columns.

    Re-delivered copies of a bridge row are left in: every caller reduces the
    rows to one per (lease, unit) pair with an aggregate copies do not change,
    which saves a shuffle on the bridge id.
    """
    leases = t.staged("leases").drop("deleted_at")
    bridge = t.staged_rows("lease_units").select("lease_unit_id", "lease_id", "unit_id", "unit_move_in")
    return bridge.join(leases, "lease_id")


def standard_rule(D, ignore_end_date: bool = False):
    """Boolean column: a lease-unit row is active on D, a date or a date column, under the standard rule."""
    d = date_lit(D)
    moved_in = F.coalesce(F.col("unit_move_in"), F.col("lease_start")) <= d
    status = F.col("lease_status")
    if ignore_end_date:
        running = status == F.lit("current")
    else:
        mtm = F.coalesce(F.col("month_to_month"), F.lit(False))
        running = ((mtm & (F.col("lease_termination").isNull() | (F.col("lease_termination") > d)))
                   | F.col("lease_end").isNull() | (F.col("lease_end") > d))
    return status.isNotNull() & (status != F.lit("canceled")) & moved_in & running


ACTIVE_COLUMNS = ["lease_id", "unit_id", "property_id", "status", "lease_start", "lease_end",
                  "month_to_month", "unit_move_in"]


def active_pairs(t: LeasingTables, D, ignore_end_date: bool = False,
                 month_to_month: bool | None = None, statuses=None) -> DataFrame:
    """Active lease-unit pairs with the lease columns the reports carry along.

    Columns of `active_lease_units` plus lease_name and primary_tenant_id.
    """
    D = as_date(D)
    rows = (lease_unit_rows(t)
            .where(standard_rule(D, ignore_end_date)
                   & month_to_month_filter(F.col("month_to_month"), month_to_month)
                   & select_values(F.col("lease_status"), statuses)))
    rows = rows.select(*[F.coalesce(F.col("unit_move_in"), F.col("lease_start")).alias(c) if c == "unit_move_in"
                         else F.col(c) for c in rows.columns])
    lease_cols = ["property_id", "lease_status", "lease_start", "lease_end", "lease_name",
                  "primary_tenant_id", "month_to_month"]
    grouped = rows.groupBy(*PAIR, *lease_cols).agg(F.min("unit_move_in").alias("unit_move_in"))
    return grouped.select(*PAIR, "property_id", F.col("lease_status").alias("status"), "lease_start", "lease_end",
                          "lease_name", "primary_tenant_id",
                          F.coalesce(F.col("month_to_month"), F.lit(False)).alias("month_to_month"),
                          "unit_move_in")


def active_lease_units(t: LeasingTables, D, ignore_end_date: bool = False,
                       month_to_month: bool | None = None, statuses=None) -> DataFrame:
    """Lease-unit pairs in force on D under the standard rule, one row per pair.

    A pair landed under several bridge ids is one pair; its unit move-in is the
    earliest.  `month_to_month` selects month-to-month leases (True), the others
    (False) or both (None); `statuses` optionally restricts lease status.
    """
    return active_pairs(t, D, ignore_end_date, month_to_month, statuses).select(*ACTIVE_COLUMNS)


def detailed_rule(D):
    d = date_lit(D)
    by_dates = (F.col("lease_start") <= d) & (F.col("lease_end").isNull() | (F.col("lease_end") > d))
    mtm_current = F.coalesce(F.col("month_to_month"), F.lit(False)) & (F.col("lease_status") == F.lit("current"))
    return by_dates | mtm_current


def detailed_active_lease_units(t: LeasingTables, D, month_to_month: bool | None = None,
                                statuses=None) -> DataFrame:
    """Lease-unit pairs in force on D under the detailed rule, one row per pair.

    `shown_start` is the lease's move-in date, which the detailed roll shows as its start.
    """
    D = as_date(D)
    rows = (lease_unit_rows(t)
            .where(detailed_rule(D)
                   & month_to_month_filter(F.col("month_to_month"), month_to_month)
                   & select_values(F.col("lease_status"), statuses)))
    return (rows.select(*PAIR, "property_id", F.col("lease_status").alias("status"),
                        F.col("move_in").alias("shown_start"), "lease_end")
            .dropDuplicates(PAIR))


def unit_prior_occupancy(t: LeasingTables, D, ignore_end_date: bool = False,
                         active: DataFrame | None = None) -> DataFrame:
    """Per live unit: latest known end among its active leases, open-ended count and status.

    A unit whose active leases are all open-ended has no latest end and reads
    'VACANT', as the move-in report has always shown it.
    """
    if active is None:
        active = active_pairs(t, D, ignore_end_date)
    per_unit = (active.groupBy("unit_id")
                .agg(F.max("lease_end").alias("latest_end"),
                     F.count_if(F.col("lease_end").isNull()).alias("open_leases")))
    units = t.staged("units").select("unit_id")
    return (units.join(per_unit, "unit_id", "left")
            .select("unit_id", "latest_end",
                    F.coalesce(F.col("open_leases"), F.lit(0)).cast("long").alias("open_leases"),
                    F.when(F.col("latest_end").isNotNull(), F.lit("OCCUPIED"))
                    .otherwise(F.lit("VACANT")).alias("prior_status")))


def leases_live_as_of(t: LeasingTables, D) -> DataFrame:
    """Leases as they stood on a past date, including rows soft-deleted on or after it."""
    from rentgrid.sources.tables import live_as_of
    return (live_as_of(t.raw("leases"), as_date(D))
            .select("id", "name", "property_id", "status", "start", "end", "deleted_at"))
