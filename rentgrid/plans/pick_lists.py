"""Pick lists: the distinct values a report's parameters can take, in scope.

Each list is a `distinct` over live rows, usually after a semi join that keeps
only values that some lease, unit or charge actually uses.  Values are kept
exactly as stored: case, padding and accents make different values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.functions.expressions import date_lit, status_label
from rentgrid.params import as_date, select_values
from rentgrid.sources.tables import LeasingTables

ACTIVE_PROPERTY = "Active"


def entities(t: LeasingTables) -> DataFrame:
    """(company_id, entity_id) over live properties."""
    return t.staged("properties").select("company_id", "entity_id").distinct()


def property_types(t: LeasingTables) -> DataFrame:
    """(entity_id, property_type) over active live properties."""
    return (t.staged("properties").where(F.col("property_status") == F.lit(ACTIVE_PROPERTY))
            .select("entity_id", "property_type").distinct())


def property_names(t: LeasingTables) -> DataFrame:
    """(company_id, entity_id, property_type, property_name) over active live properties."""
    return (t.staged("properties").where(F.col("property_status") == F.lit(ACTIVE_PROPERTY))
            .select("company_id", "entity_id", "property_type", "property_name").distinct())


def property_areas(t: LeasingTables) -> DataFrame:
    """Active property names with the total base area of their units; the largest total per repeated name."""
    props = (t.staged("properties").where(F.col("property_status") == F.lit(ACTIVE_PROPERTY))
             .select("property_id", "company_id", "property_name"))
    totals = (t.staged("units").groupBy("property_id")
              .agg(F.coalesce(F.sum("base_area"), F.lit(0.0)).alias("total")))
    return (props.join(totals, "property_id")
            .groupBy("company_id", "property_name").agg(F.max("total").alias("area")))


def _leases_with_live_unit(t: LeasingTables) -> DataFrame:
    units = t.staged("units").select("unit_id")
    bridge = t.staged_rows("lease_units").select("lease_id", "unit_id").join(units, "unit_id")
    return t.staged("leases").join(bridge, "lease_id", "left_semi")


def lease_statuses(t: LeasingTables, with_end_only: bool = False) -> DataFrame:
    """Non-null statuses of live leases having a live unit, with their display label.

    `with_end_only` lists statuses of leases with an end date only (the expiration report's list).
    """
    leases = _leases_with_live_unit(t)
    if with_end_only:
        leases = leases.where(F.col("lease_end").isNotNull())
    return (leases.where(F.col("lease_status").isNotNull())
            .select(F.col("lease_status").alias("status")).distinct()
            .withColumn("label", status_label("status")))


def month_to_month_values(t: LeasingTables) -> DataFrame:
    """'True' / 'False' month-to-month values present among leases with a live unit (NULL reads 'False')."""
    return (_leases_with_live_unit(t)
            .select(F.when(F.col("month_to_month") == F.lit(True), F.lit("True")).otherwise(F.lit("False"))
                    .alias("value"))
            .distinct())


def charge_items(t: LeasingTables, D) -> DataFrame:
    """Items of live charges not terminated before D."""
    d = date_lit(as_date(D))
    return (t.staged("lease_recurring_charges")
            .where(F.col("terminate_date").isNull() | (F.col("terminate_date") >= d))
            .select("item_id").distinct())


def floor_plans(t: LeasingTables) -> DataFrame:
    """Floor plans of live units; NULL reads as one space, the empty string stays separate."""
    return t.staged("units").select("floor_plan").distinct()


def area_types(t: LeasingTables) -> DataFrame:
    """(unit_class, area type) of live units and their live area history; NULL type for units without history."""
    items = t.staged_rows("unit_square_footage_items").select("unit_id", "area_type").distinct()
    return (t.staged("units").select("unit_id", "unit_class").join(items, "unit_id", "left")
            .select("unit_class", F.col("area_type").alias("square_footage_type")).distinct())


def lease_names(t: LeasingTables, having: str = "charges") -> DataFrame:
    """(status, lease_name) of live leases carrying a live charge (`having="charges"`),
    a live deposit (`"deposits"`), or all live leases (`"all"`)."""
    leases = t.staged("leases")
    if having == "charges":
        leases = leases.join(t.staged("lease_recurring_charges").select("lease_id"), "lease_id", "left_semi")
    elif having == "deposits":
        leases = leases.join(t.staged("lease_deposits").select("lease_id"), "lease_id", "left_semi")
    elif having != "all":
        raise ValueError(having)
    return leases.select(F.col("lease_status").alias("status"), "lease_name").distinct()


def deposit_types(t: LeasingTables) -> DataFrame:
    """(deposit_type, refundable) of live deposits on live, non-canceled leases."""
    leases = (t.staged("leases")
              .where(F.col("lease_status").isNotNull() & (F.col("lease_status") != F.lit("canceled")))
              .select("lease_id"))
    return (t.staged("lease_deposits").join(leases, "lease_id", "left_semi")
            .select("deposit_type", "refundable").distinct())


CHOICES = ["company_id", "entity_id", "property_type", "property_name", "lease_status"]


def pick_list_choices(t: LeasingTables, D) -> DataFrame:
    """All pick lists in one table: each value with the combinations of earlier choices under which it occurs.

    `list` is lease_status, month_to_month, item, lease_name, deposit_type, floor_plan or unit_class.  Covers active
    properties; lease_status holds status labels and is NULL for the two lists of units.  The table is small, so a
    form can keep it and serve every list from it with `choose`.
    """
    properties = t.staged("properties").where(F.col("property_status") == ACTIVE_PROPERTY).select("property_id", *CHOICES[:-1])
    units = t.staged("units").select("unit_id", "property_id", "floor_plan", "unit_class")
    mtm = F.when(F.col("month_to_month") == F.lit(True), "True").otherwise("False")
    leases = t.staged("leases").select("lease_id", F.col("property_id").alias("lease_property_id"), "lease_name", status_label("lease_status").alias("lease_status"), mtm.alias("month_to_month"))
    on_units = leases.join(t.staged_rows("lease_units").select("lease_id", "unit_id"), "lease_id").join(units, "unit_id")
    charges = t.staged("lease_recurring_charges").select("lease_id", "unit_id", "item_id", "terminate_date")
    charged = leases.join(charges, "lease_id").join(units, "unit_id")
    running = F.col("terminate_date").isNull() | (F.col("terminate_date") >= date_lit(as_date(D)))
    deposits = leases.join(t.staged("lease_deposits").select("lease_id", "deposit_type"), "lease_id").withColumn("property_id", F.col("lease_property_id"))

    def values(rows: DataFrame, **lists: Column) -> DataFrame:
        """One row per list and value of each row, with its property and lease status."""
        listed = F.array(*[F.struct(F.lit(name).alias("list"), value.alias("value")) for name, value in lists.items()])
        status = F.col("lease_status") if "lease_status" in rows.columns else F.lit(None).cast("string").alias("lease_status")
        return rows.select("property_id", status, F.explode(listed).alias("v")).select("v.list", "v.value", "property_id", "lease_status").distinct()

    found = [values(on_units, lease_status=F.col("lease_status"), month_to_month=F.col("month_to_month")),
             values(charged, item=F.when(running, F.col("item_id")), lease_name=F.col("lease_name")),
             values(deposits, deposit_type=F.col("deposit_type")),
             values(units, floor_plan=F.col("floor_plan"), unit_class=F.col("unit_class"))]
    rows = reduce(DataFrame.unionByName, found).where(F.col("value").isNotNull())
    return rows.join(properties, "property_id").select("list", "value", *CHOICES).distinct()


def choose(choices: DataFrame, name: str, **earlier) -> DataFrame:
    """The values of one pick list after earlier choices, each a value or a list of values.

    `earlier` may name company_id, entity_id, property_type, property_name and lease_status; None means any.  The
    lists of units don't depend on the lease status.
    """
    unknown = set(earlier) - set(CHOICES)
    if unknown:
        raise ValueError(f"not a choice: {', '.join(sorted(unknown))}")
    rows = choices.where(F.col("list") == name)
    for column, chosen in earlier.items():
        if chosen is not None:
            fits = select_values(F.col(column), chosen if isinstance(chosen, (list, tuple, set)) else [chosen])
            rows = rows.where(fits | F.col("list").isin("floor_plan", "unit_class") if column == "lease_status" else fits)
    return rows.select("value").distinct()
