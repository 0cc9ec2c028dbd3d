"""Occupancy: occupied and vacant area per unit, property and month.

`occupancy_detail` takes the rent roll's rows (unit x active lease, or one
vacant row) and splits each unit's area into occupied and vacant parts, raw and
allocated across the unit's leases, with rent and other charges at their billed
amounts.  As the occupancy report has always done, a lease's charges count
twice when some of its deposits are refundable and some are not.

`occupancy_monthly_trend` applies the as-of rules at twelve month ends in one
plan: lease-unit rows and area history are expanded by the month list (a fixed
fan-out of twelve) and evaluated against a month column, instead of running
twelve separate reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.functions.expressions import percent, safe_ratio
from rentgrid.operators.deposits import deposit_facts
from rentgrid.operators.leases import PAIR, lease_unit_rows, standard_rule
from rentgrid.params import add_months
from rentgrid.plans.rent_roll import RentRollInputs, rent_roll_inputs, roll_rows
from rentgrid.sources.tables import LeasingTables

DETAIL_COLUMNS = [
    "property_id", "unit_id", "unit_name", "unit_class", "lease_id", "occupancy", "area",
    "occupied_area", "vacant_area", "occupied_pct", "vacant_pct", "allocated_occupied_area",
    "allocated_vacant_area", "allocated_occupied_pct", "allocated_vacant_pct", "rent", "other",
    "annual_rent_rate", "annual_other_rate",
]


def billed_charges(inputs: RentRollInputs, t: LeasingTables, count_once: bool = False) -> DataFrame:
    """Rent and other charges per lease-unit at billed amounts, times the lease's refundable-value count.

    `count_once` drops the multiplier, so each charge counts once.
    """
    zero = F.lit(0.0)
    sums = (inputs.charges.groupBy(*PAIR)
            .agg(F.sum(F.when(F.col("is_rent"), F.col("amount")).otherwise(zero)).alias("rent"),
                 F.sum(F.when(~F.col("is_rent"), F.col("amount")).otherwise(zero)).alias("other")))
    if count_once:
        return sums
    multiplier = deposit_facts(t).select(
        "lease_id", F.greatest(F.col("refundable_values"), F.lit(1)).alias("deposit_multiplier"))
    return (sums.join(multiplier, "lease_id", "left")
            .select(*PAIR,
                    (F.col("rent") * F.coalesce(F.col("deposit_multiplier"), F.lit(1))).alias("rent"),
                    (F.col("other") * F.coalesce(F.col("deposit_multiplier"), F.lit(1))).alias("other")))


def detail_rows(t: LeasingTables, inputs: RentRollInputs, count_once: bool = False) -> DataFrame:
    rows = roll_rows(inputs).join(billed_charges(inputs, t, count_once), PAIR, "left")
    occupied = F.col("lease_id").isNotNull()
    zero = F.lit(0.0)
    occupied_area = F.when(occupied, F.col("area")).otherwise(zero)
    vacant_area = F.when(~occupied, F.col("area")).otherwise(zero)
    divisor = F.when(occupied, F.col("lease_count")).otherwise(F.lit(1))
    return rows.select(
        "property_id", "unit_id", "unit_name", "unit_class", "lease_id", "status", "property_area",
        F.when(occupied, F.lit("OCCUPIED")).otherwise(F.lit("VACANT")).alias("occupancy"),
        "area",
        occupied_area.alias("occupied_area"), vacant_area.alias("vacant_area"),
        percent(occupied_area, F.col("property_area"), 0.0).alias("occupied_pct"),
        percent(vacant_area, F.col("property_area"), 0.0).alias("vacant_pct"),
        (occupied_area / divisor).alias("allocated_occupied_area"),
        (vacant_area / divisor).alias("allocated_vacant_area"),
        (percent(occupied_area, F.col("property_area"), 0.0) / divisor).alias("allocated_occupied_pct"),
        (percent(vacant_area, F.col("property_area"), 0.0) / divisor).alias("allocated_vacant_pct"),
        F.when(occupied, F.col("rent")).alias("rent"),
        F.when(occupied, F.col("other")).alias("other"),
    ).withColumn("annual_rent_rate", safe_ratio(F.col("rent") * F.lit(12.0), F.col("area"), 0.0)) \
     .withColumn("annual_other_rate", safe_ratio(F.col("other") * F.lit(12.0), F.col("area"), 0.0))


def occupancy_rows(t: LeasingTables, D, unit_classes=None, month_to_month=None,
                   ignore_end_date: bool = False, count_once: bool = False) -> DataFrame:
    """Detail rows with the extra columns the summaries need (status, property_area)."""
    inputs = rent_roll_inputs(t, D, month_to_month=month_to_month, ignore_end_date=ignore_end_date,
                              unit_classes=unit_classes, share_before_class_filter=True)
    return detail_rows(t, inputs, count_once)


def occupancy_detail(t: LeasingTables, D, unit_classes=None, month_to_month=None,
                     ignore_end_date: bool = False, count_once: bool = False) -> DataFrame:
    """Occupied and vacant area per unit and active lease on D, raw and allocated, with charges.

    `count_once` counts each charge once instead of once per distinct
    refundable value of the lease's deposits.
    """
    return occupancy_rows(t, D, unit_classes, month_to_month, ignore_end_date, count_once).select(*DETAIL_COLUMNS)


def occupancy_summary(t: LeasingTables, D, unit_classes=None, month_to_month=None,
                      ignore_end_date: bool = False) -> DataFrame:
    """Per (property, unit name, unit class): units, area, area occupied by current leases, charges."""
    rows = occupancy_rows(t, D, unit_classes, month_to_month, ignore_end_date)
    keys = ["property_id", "unit_name", "unit_class"]
    per_unit = (rows.groupBy(*keys, "unit_id")
                .agg(F.first("area").alias("area"),
                     F.bool_or(F.col("status") == F.lit("current")).alias("current_lease"),
                     F.sum("rent").alias("rent"), F.sum("other").alias("other")))
    zero = F.lit(0.0)
    return (per_unit.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("units"),
                 F.sum("area").alias("area"),
                 F.sum(F.when(F.col("current_lease") == F.lit(True), F.col("area")).otherwise(zero))
                 .alias("occupied_area"),
                 F.coalesce(F.sum("rent"), zero).alias("rent"),
                 F.coalesce(F.sum("other"), zero).alias("other")))


def occupancy_totals(t: LeasingTables, D, unit_classes=None, month_to_month=None,
                     ignore_end_date: bool = False, per_property: bool = True) -> DataFrame:
    """Units, units by class, allocated occupied and vacant area, occupancy and charges per property.

    `per_property=False` gives the same figures for all properties together, as one row.
    """
    rows = occupancy_rows(t, D, unit_classes, month_to_month, ignore_end_date)
    keys = ["property_id"] if per_property else []
    sums = {"occupied_area": "allocated_occupied_area", "vacant_area": "allocated_vacant_area", "rent": "rent", "other": "other"}
    # A unit has one class, so the units of the classes add up.
    by_class = (rows.groupBy(*keys, "unit_class")
                .agg(F.count_distinct("unit_id").alias("units"), *[F.sum(c).alias(name) for name, c in sums.items()]))
    totals = (by_class.groupBy(*keys)
              .agg(F.sum("units").alias("all_units"),
                   F.sort_array(F.collect_list(F.struct("unit_class", "units"))).alias("units_by_class"),
                   *[F.sum(name).alias(name) for name in sums]))
    whole = F.col("occupied_area") + F.col("vacant_area")
    zero = F.lit(0.0)
    return totals.select(*keys, F.coalesce("all_units", F.lit(0)).alias("units"), "units_by_class", "occupied_area", "vacant_area",
                         percent(F.col("occupied_area"), whole).alias("occupied_pct"),
                         F.coalesce("rent", zero).alias("rent"), F.coalesce("other", zero).alias("other"))


def portfolio_occupancy(t: LeasingTables, D, **choices) -> DataFrame:
    """The occupancy summary added up for the whole portfolio, each company and each entity.

    `level` is portfolio, company or entity; company_id and entity_id are NULL where a level spans them.  The ratio
    comes from the summed areas.  Sums go through one row per property, so levels cost no further pass over the units.
    """
    sums = ["units", "area", "occupied_area", "rent", "other"]
    per_property = occupancy_summary(t, D, **choices).groupBy("property_id").agg(*[F.sum(c).alias(c) for c in sums])
    owners = t.staged("properties").select("property_id", "company_id", "entity_id")
    totals = (per_property.join(owners, "property_id").rollup("company_id", "entity_id")
              .agg(F.grouping_id().alias("_spans"), F.count(F.lit(1)).alias("properties"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]))
    level = F.when(F.col("_spans") == 3, "portfolio").when(F.col("_spans") == 1, "company").otherwise("entity")
    return totals.where("properties > 0").select(
        level.alias("level"), "company_id", "entity_id", "properties", "units", "area", "occupied_area",
        (F.col("area") - F.col("occupied_area")).alias("vacant_area"), safe_ratio(F.col("occupied_area"), F.col("area")).alias("occupancy_ratio"), "rent", "other")


def month_ends(year: int) -> list[dt.date]:
    """Last day of each month of `year`."""
    return [add_months(dt.date(year, m, 1), 1) - dt.timedelta(days=1) for m in range(1, 13)]


def occupancy_monthly_trend(t: LeasingTables, months: list[dt.date], area_type: str = "Total") -> DataFrame:
    """Per (property, month end): units, occupied units, total and occupied area, occupancy percentage."""
    month_array = F.array(*[F.lit(m) for m in months])
    props = t.staged("properties").select("property_id")
    units = (t.staged("units").select("unit_id", "property_id", "base_area")
             .join(props, "property_id")
             .withColumn("month_end", F.explode(month_array)))
    occupied = (lease_unit_rows(t)
                .withColumn("month_end", F.explode(month_array))
                .where(standard_rule(F.col("month_end")))
                .select("unit_id", "month_end").distinct()
                .withColumn("occupied", F.lit(True)))
    history = (t.staged_rows("unit_square_footage_items")
               .where(F.col("area_type") == F.lit(area_type))
               .withColumn("month_end", F.explode(month_array))
               .where(F.col("as_of_date") <= F.col("month_end"))
               .groupBy("unit_id", "month_end")
               .agg(F.max(F.struct("as_of_date", "area_value")).alias("latest")))
    per_unit = (units.join(history, ["unit_id", "month_end"], "left")
                .join(occupied, ["unit_id", "month_end"], "left")
                .select("property_id", "month_end", "unit_id",
                        F.coalesce(F.col("latest.area_value"), F.col("base_area")).alias("area"),
                        F.coalesce(F.col("occupied"), F.lit(False)).alias("occupied")))
    out = (per_unit.groupBy("property_id", "month_end")
           .agg(F.count(F.lit(1)).alias("units"),
                F.count_if(F.col("occupied")).alias("occupied_units"),
                F.sum("area").alias("total_area"),
                F.sum(F.when(F.col("occupied"), F.col("area")).otherwise(F.lit(0.0))).alias("occupied_area")))
    return out.select("property_id", "month_end", "units", "occupied_units", "total_area",
                      "occupied_area",
                      percent(F.col("occupied_area"), F.col("total_area")).alias("occupancy_pct"))
