"""Unit areas on a date and their share of the property.

Areas are effective-dated: a unit's history of measured areas by type.  The
area on a date is the latest measurement of the type on or before it (the
largest value if several share that date), else the unit's base area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.functions.expressions import date_lit
from rentgrid.params import as_date
from rentgrid.sources.tables import LeasingTables


def latest_areas(items: DataFrame, D, area_type: str = "Total", keys: list[str] = ["unit_id"]) -> DataFrame:
    """Per unit with history of the type dated by D: (unit_id, latest struct of as_of_date and area_value).

    `items` is the staged area history.  With a date column for D, `keys` names it too.

    The latest-date, largest-value pick is one `max` of a (date, value) struct
    per unit: structs order by date, then value, with NULL values lowest, so
    the value is NULL only when every measurement on the latest date is NULL.
    A max ignores re-delivered copies, so the history needs no de-duplication,
    and it is combined map-side before the shuffle.
    """
    return (items.where((F.col("area_type") == F.lit(area_type)) & (F.col("as_of_date") <= date_lit(D)))
            .groupBy(*keys)
            .agg(F.max(F.struct("as_of_date", "area_value")).alias("latest")))


def with_area(units: DataFrame, history: DataFrame, keys: list[str] = ["unit_id"]) -> DataFrame:
    """Adds area (history value, else base area) and from_history to unit rows carrying base_area."""
    return (units.join(history, keys, "left")
            .select(*units.columns, F.coalesce(F.col("latest.area_value"), F.col("base_area")).alias("area"),
                    F.col("latest.area_value").isNotNull().alias("from_history")))


def unit_area_as_of(t: LeasingTables, D, area_type: str = "Total",
                    units: DataFrame | None = None) -> DataFrame:
    """One row per live unit: unit_id, property_id, area, from_history."""
    if units is None:
        units = t.staged("units")
    history = latest_areas(t.staged_rows("unit_square_footage_items"), as_date(D), area_type)
    return (with_area(units.select("unit_id", "property_id", "base_area"), history)
            .select("unit_id", "property_id", "area", "from_history"))


def property_area_totals(areas: DataFrame, area_col: str = "area") -> DataFrame:
    """Sum of unit areas per property (NULLs skipped), pre-aggregated before any join back."""
    return areas.groupBy("property_id").agg(F.sum(area_col).alias("property_area"))


def with_property_share(areas: DataFrame, area_col: str = "area") -> DataFrame:
    """Adds property_area and share_pct (0 when the property area is 0, NULL on NULL).

    The total is an aggregate joined back on property, not a property-wide window,
    so a property holding a large share of all units is not sorted in one task.
    """
    totals = property_area_totals(areas, area_col)
    return (areas.join(totals, "property_id", "left")
            .withColumn("share_pct",
                        F.when(F.col("property_area") == 0, F.lit(0.0))
                        .otherwise(F.col(area_col) / F.col("property_area") * F.lit(100.0))))


def unit_area_share(t: LeasingTables, D, area_type: str = "Total") -> DataFrame:
    """Each live unit's area on D as a percentage of its property's total unit area."""
    return (with_property_share(unit_area_as_of(t, D, area_type))
            .select("unit_id", "property_id", "area", "property_area", "share_pct"))
