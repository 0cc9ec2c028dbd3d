"""General relational helpers the reports are assembled from.

* `lookup_first` - the first match from another dataset per key (never multiplies rows);
* `value_at` - the value of a dated series in force on each row's own date;
* `lookup_all` - every match per key as a sorted list, optionally joined into text;
* `distinct_names` - distinct texts of a group joined with a separator;
* `pivot_periods` - one zero-filled column per period offset from an anchor;
* `subtotals` - group footers and a grand total in one pass (`rollup` with a level marker);
* `area_weighted_rate` - sum(rate x area) / sum(area), NULL when no area.

Each aggregates on the key before joining, so a lookup side is reduced to one
row per key however many matches it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_first(df: DataFrame, other: DataFrame, on: list[str], order: list[str], fields: list[str],
                 prefix: str = "") -> DataFrame:
    """Left-join `fields` of the first row of `other` per key, first by ascending `order`."""
    picked = (other.groupBy(*on)
              .agg(F.min_by(F.struct(*fields), F.struct(*order)).alias("_first"))
              .select(*on, *[F.col(f"_first.{f}").alias(prefix + f) for f in fields]))
    return df.join(picked, on, "left")


def value_at(rows: DataFrame, dated: DataFrame, on: list[str], series: list[str], at: str, date: str, value: str,
             look: str = "back") -> DataFrame:
    """As-of join with a date of its own for each row: `value` of each series on the date in column `at`.

    `dated` holds series of values, one per `on` and `series`, each with at most one value per date.  Looking back
    takes the latest value dated by `at`, looking forward the earliest one dated from it on; a NULL `at` bounds
    nothing.  Gives each distinct row once per matching series that has such a value.  Values are reduced map-side.
    """
    if look not in ("back", "forward"):
        raise ValueError(look)
    back = look == "back"
    in_reach = F.col(date) <= F.col(at) if back else F.col(date) >= F.col(at)
    pick = (F.max_by if back else F.min_by)(value, date)
    matches = rows.join(dated, on).where(F.col(at).isNull() | in_reach)
    return matches.groupBy(*rows.columns, *series).agg(pick.alias(value))


def lookup_all(df: DataFrame, other: DataFrame, on: list[str], fields: list[str], name: str,
               sep: str | None = None) -> DataFrame:
    """Left-join every match of `other` per key as a sorted list of structs (or text joined by `sep`).

    With `sep`, `fields` must be a single text column.
    """
    if sep is not None:
        (field,) = fields
        value = F.array_join(F.sort_array(F.collect_list(F.col(field))), sep)
    else:
        value = F.sort_array(F.collect_list(F.struct(*fields)))
    return df.join(other.groupBy(*on).agg(value.alias(name)), on, "left")


def distinct_names(column: str, sep: str = "/") -> Column:
    """Aggregate: distinct texts in ascending order joined by `sep`; NULL when there are none."""
    values = F.sort_array(F.collect_set(F.col(column)))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def pivot_periods(df: DataFrame, keys: list[str], period_col: str, value_col: str, periods: list,
                  names: list[str]) -> DataFrame:
    """One column per period (0 when the group has no value there); `names` label the columns."""
    zero = F.lit(0.0)
    cols = [F.coalesce(F.sum(F.when(F.col(period_col) == F.lit(p), F.col(value_col))), zero).alias(n)
            for p, n in zip(periods, names)]
    return df.groupBy(*keys).agg(*cols)


def subtotals(df: DataFrame, levels: list[str], sums: list[str], distinct_counts: list[str] = ()) -> DataFrame:
    """Rows for every prefix of `levels` (group footers) and a grand total, with `level` = grouping depth.

    `level` counts the grouped columns (len(levels) for detail groups, 0 for the
    grand total); the rolled-up columns are NULL on footer rows.
    """
    aggs = [F.sum(c).alias(c) for c in sums] + [F.count_distinct(c).alias(f"distinct_{c}") for c in distinct_counts]
    depth = sum((1 - F.grouping(c) for c in levels), F.lit(0))
    return df.rollup(*levels).agg(*aggs, depth.cast("int").alias("level"))


def area_weighted_rate(rate: str, area: str) -> Column:
    """Aggregate: sum(rate x area) / sum(area) over rows where both are known; NULL when that area is 0."""
    both = F.col(rate).isNotNull() & F.col(area).isNotNull()
    weighted = F.sum(F.when(both, F.col(rate) * F.col(area)))
    total = F.sum(F.when(both, F.col(area)))
    return F.when(total != 0, weighted / total)


def order_report(df: DataFrame, keys: list[str], natural: list[str] = ()) -> DataFrame:
    """Final report order: `keys` ascending with NULLs last; columns in `natural` sort naturally.

    A global sort is range-partitioned by Spark, so it stays parallel; apply it
    once, last, and only when the output order matters.
    """
    from rentgrid.functions.expressions import natural_key
    order = [natural_key(F.col(k)).asc_nulls_last() if k in natural else F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order)
