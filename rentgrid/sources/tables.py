"""Reading and staging the landed leasing tables.

`LeasingTables` is the entry point every report takes.  It reads each table
lazily from `<location>/<table>.parquet` with its declared schema and exposes:

* `raw(name)`    - the table as landed, raw names, soft-deleted rows included;
* `live(name)`   - rows with `deleted_at` NULL, each id once, raw names;
* `staged(name)` - the live rows renamed to staged names, company ids cast to
                   integers and a NULL unit floor plan shown as one space.

`scoped(...)` gives the same tables for some companies, entities or properties only, and `as_it_stood(day)` as they
were on a past day, so that any report can be run again as it read then.

Nothing is read until an action runs; filters and column choices made by the
reports are pushed into the Parquet scans by Spark.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentgrid.params import as_date, select_values
from rentgrid.sources.schemas import RAW_SCHEMAS, REDELIVERED, STAGED_NAMES

# How a table's rows belong to a property: its reference column and the table that it points at.  Reports join
# the tables that are not listed to one of these.
OWNERS = {"units": ("property_id", "properties"), "leases": ("property_id", "properties"),
          "lease_recurring_charges": ("unit_id", "units"), "lease_deposits": ("lease_id", "leases"), "rent_percentages": ("lease_id", "leases"),
          "sales_entry": ("lease_id", "leases")}


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column or stores it with another type."""


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when the file at `path` lacks a declared column of `name` or types it differently.

    Only the Parquet footer is read.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for declared in RAW_SCHEMAS[name].fields:
        if declared.name not in found:
            problems.append(f"missing column {declared.name}")
        elif found[declared.name] != declared.dataType:
            problems.append(f"column {declared.name} is {found[declared.name].simpleString()}, "
                            f"declared {declared.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name} at {path}: " + "; ".join(problems))


def to_int(column: Column) -> Column:
    """Text holding an integer, as an integer; NULL when it is not one."""
    return column.try_cast("int")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Rename a live table to its staged names and apply the staging casts (one projection)."""
    renames = STAGED_NAMES[name]
    exprs = []
    for raw in df.columns:
        target = renames.get(raw, raw)
        if target == "company_id":
            exprs.append(f"try_cast(`{raw}` AS INT) AS `{target}`")
        elif name == "units" and raw == "floorplan":
            exprs.append(f"coalesce(`{raw}`, ' ') AS `{target}`")
        else:
            exprs.append(f"`{raw}` AS `{target}`")
    return df.selectExpr(*exprs)


def keep_live(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.where(F.col("deleted_at").isNull())


def live_as_of(df: DataFrame, as_of) -> DataFrame:
    """Rows as they stood on a past date: not deleted, or deleted on or after it (UTC midnight)."""
    start = F.to_timestamp(F.lit(str(as_of)))
    return df.where(F.col("deleted_at").isNull() | (F.col("deleted_at") >= start))


def as_it_stood(df: DataFrame, day) -> DataFrame:
    """The rows that were live at the start of `day` (UTC), shown as live.

    Entries of lists that have a `deleted_at` of their own are treated likewise.
    """
    start, never = F.to_timestamp(F.lit(str(day))), F.lit(None).cast("timestamp")
    restored = {"deleted_at": never}
    for column in df.schema.fields:
        if isinstance(column.dataType, T.ArrayType) and "deleted_at" in getattr(column.dataType.elementType, "names", []):
            entries = F.filter(column.name, lambda e: e["deleted_at"].isNull() | (e["deleted_at"] >= start))
            restored[column.name] = F.transform(entries, lambda e: e.withField("deleted_at", never))
    return live_as_of(df, day).withColumns(restored)


@dataclass
class LeasingTables:
    """Lazy access to the leasing tables under one folder."""

    spark: SparkSession
    location: str
    verify: bool = False
    scope: Column | None = None
    stood: dt.date | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def scoped(self, company_id: int | list[int] | None = None, entities=None, property_names=None) -> LeasingTables:
        """The tables with the rows of the chosen properties only; None means any, an empty list none.

        `company_id` is a company or a list of them.

        Soft-deleted properties count as well, so the rows of all companies together are those of the
        unscoped tables, apart from rows that belong to no property.
        """
        chosen = (select_values(to_int(F.col("company_relation_id")), [company_id] if isinstance(company_id, int) else company_id)
                  & select_values(F.col("entity_id"), entities) & select_values(F.col("name"), property_names))
        return replace(self, scope=chosen if self.scope is None else self.scope & chosen, _cache={})

    def as_it_stood(self, day) -> LeasingTables:
        """The tables as they were at the start of `day` (UTC): rows deleted since then are live again."""
        return replace(self, stood=as_date(day), _cache={})

    def _in_scope(self, df: DataFrame, name: str) -> DataFrame:
        if self.scope is None:
            return df
        if name == "properties":
            return df.where(self.scope)
        if name not in OWNERS:
            return df
        column, owner = OWNERS[name]
        return df.join(self.landed(owner).select(F.col("id").alias(column)), column, "left_semi").select(*df.columns)

    def path(self, name: str) -> str:
        return os.path.join(self.location, f"{name}.parquet")

    def raw(self, name: str) -> DataFrame:
        """The table as landed, or as it stood on the chosen day."""
        rows = self.landed(name)
        return rows if self.stood is None else as_it_stood(rows, self.stood)

    def landed(self, name: str) -> DataFrame:
        """The table as landed, in scope, whatever day was chosen."""
        if name not in RAW_SCHEMAS:
            raise KeyError(f"unknown table {name}")
        key = ("landed", name)
        if key not in self._cache:
            if self.verify:
                check_schema(self.spark, self.path(name), name)
            self._cache[key] = self._in_scope(self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name)), name)
        return self._cache[key]

    def live(self, name: str) -> DataFrame:
        """Live rows, one per id (re-delivered copies are exact, so any copy will do)."""
        key = ("live", name)
        if key not in self._cache:
            df = self.live_rows(name)
            if name in REDELIVERED:
                df = df.dropDuplicates(["id"])
            self._cache[key] = df
        return self._cache[key]

    def live_rows(self, name: str) -> DataFrame:
        """Live rows with copies left in, for callers whose aggregate ignores copies (max, min, any)."""
        key = ("live_rows", name)
        if key not in self._cache:
            self._cache[key] = keep_live(self.raw(name))
        return self._cache[key]

    def staged(self, name: str) -> DataFrame:
        key = ("staged", name)
        if key not in self._cache:
            self._cache[key] = stage(self.live(name), name)
        return self._cache[key]

    def staged_rows(self, name: str) -> DataFrame:
        """Staged names over live rows with copies left in (see `live_rows`)."""
        key = ("staged_rows", name)
        if key not in self._cache:
            self._cache[key] = stage(self.live_rows(name), name)
        return self._cache[key]


def load_tables(spark: SparkSession, location: str, verify: bool = False) -> LeasingTables:
    """Open the leasing tables stored under `location`."""
    return LeasingTables(spark, location, verify)


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict, partitions: int,
                    lower_id: int, upper_id: int) -> DataFrame:
    """Read a leasing table straight from the application database, split into `partitions` id ranges.

    The id bounds only shape the ranges (rows outside them are still read);
    the declared schema's columns are selected so types match the Parquet path.
    """
    df = spark.read.jdbc(url, name, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=partitions, properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name].fields])
