"""Staging and validation jobs over the landed tables.

`stage_sources` is the entry job of a reporting run: it reads every landed
table with its declared schema (failing on a missing or mistyped column), drops
soft-deleted rows and re-delivered copies, renames to the staged names and
writes one staged table per source, replacing the previous version.  It
returns one row of counts per table; the staged count is the number of live
ids, which is the row count of the table written.

`publish_staged_views` registers each staged table as `stg_<table>` for SQL
users.  `validate_sources` checks references and domain rules, writes the
violating rows (with their rule) to a quarantine folder and the clean rows,
unchanged, to a passed folder, and returns violation counts per rule.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.functions.expressions import KNOWN_FREQUENCIES
from rentgrid.sources.schemas import TABLES
from rentgrid.sources.tables import LeasingTables, check_schema, load_tables


def stage_sources(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the staged tables under `target` and return (table_name, raw_rows, deleted_rows, staged_rows)."""
    t = load_tables(spark, source, verify=True)
    counts = []
    for name in TABLES:
        check_schema(spark, t.path(name), name)
        out = os.path.join(target, name)
        t.staged(name).write.mode("overwrite").parquet(out)
        live_id = F.when(F.col("deleted_at").isNull(), F.col("id"))
        counts.append(t.raw(name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.col("deleted_at").isNotNull()).alias("deleted_rows"),
            F.count_distinct(live_id).alias("staged_rows")))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def view_name(table: str) -> str:
    return f"stg_{table}"


def publish_staged_views(spark: SparkSession, staged_location: str) -> DataFrame:
    """Register every staged table under `staged_location` as a temp view `stg_<table>`; return row counts."""
    counts = []
    for name in TABLES:
        spark.read.parquet(os.path.join(staged_location, name)).createOrReplaceTempView(view_name(name))
        counts.append(spark.sql(f"SELECT '{view_name(name)}' AS view_name, count(*) AS rows FROM {view_name(name)}"))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


@dataclass(frozen=True)
class Rule:
    table: str
    name: str
    # Live rows of `table` that violate the rule, given the tables.
    violating: object


def _orphans(t: LeasingTables, table: str, column: str, parent: str, nullable: bool = False) -> Rule:
    def violating(t: LeasingTables) -> DataFrame:
        rows = t.live(table)
        if nullable:
            rows = rows.where(F.col(column).isNotNull())
        # Distinct referenced values first: a hot key is one row before the anti join.
        parents = t.live(parent).select(F.col("id").alias("_ref"))
        missing = (rows.select(F.col(column).alias("_ref")).distinct()
                   .join(parents, "_ref", "left_anti"))
        return rows.join(missing, rows[column] == missing["_ref"], "left_semi")
    return Rule(table, f"orphan_{column}", violating)


def _where(table: str, name: str, condition) -> Rule:
    return Rule(table, name, lambda t: t.live(table).where(condition(t)))


def _sale_outside_lease(t: LeasingTables) -> DataFrame:
    leases = t.live("leases").select(F.col("id").alias("_lease"), F.col("start").alias("_start"),
                                     F.col("end").alias("_end"))
    sales = t.live("sales_entry")
    outside = (F.col("transaction_date") < F.col("_start")) | (
        F.col("_end").isNotNull() & (F.col("transaction_date") > F.col("_end")))
    return (sales.join(leases, sales["lease_id"] == leases["_lease"]).where(outside)
            .drop("_lease", "_start", "_end"))


def rules(t: LeasingTables) -> list[Rule]:
    known: Column = F.col("frequency").isin(list(KNOWN_FREQUENCIES))
    return [
        _orphans(t, "units", "property_id", "properties"),
        _orphans(t, "leases", "property_id", "properties"),
        _orphans(t, "leases", "primaryTenantId", "tenants", nullable=True),
        _orphans(t, "lease_units", "lease_id", "leases"),
        _orphans(t, "lease_units", "unit_id", "units"),
        _orphans(t, "lease_recurring_charges", "lease_id", "leases"),
        _orphans(t, "lease_recurring_charges", "unit_id", "units"),
        _orphans(t, "lease_recurring_charge_amounts", "recurring_charge_id", "lease_recurring_charges"),
        _orphans(t, "lease_deposits", "lease_id", "leases"),
        _orphans(t, "rent_percentages", "lease_id", "leases"),
        _orphans(t, "sales_entry", "lease_id", "leases"),
        _where("lease_recurring_charge_amounts", "bad_frequency", lambda t: F.coalesce(~known, F.lit(True))),
        _where("leases", "end_before_start", lambda t: F.col("end") < F.col("start")),
        Rule("sales_entry", "sale_outside_lease", _sale_outside_lease),
    ]


def validate_sources(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Count violations per (table, rule), quarantine violating rows and pass clean rows on unchanged.

    Quarantined rows go to `<target>/quarantine/<table>` with a `rule` column
    (a row breaking two rules appears twice); rows breaking no rule go to
    `<target>/passed/<table>` with their columns as read.
    """
    t = load_tables(spark, source, verify=True)
    by_table: dict[str, list[Rule]] = {}
    for rule in rules(t):
        by_table.setdefault(rule.table, []).append(rule)
    counts = []
    for table in TABLES:
        live = t.live(table)
        if table in by_table:
            path = os.path.join(target, "quarantine", table)
            broken = [rule.violating(t).withColumn("rule", F.lit(rule.name)) for rule in by_table[table]]
            reduce(DataFrame.unionByName, broken).write.mode("overwrite").parquet(path)
            # Counts and passed rows go by what was written, so that each rule is checked once.
            quarantined = spark.read.parquet(path)
            counts += [quarantined.where(F.col("rule") == rule.name).agg(F.count_distinct("id").alias("violations"))
                       .select(F.lit(table).alias("table_name"), F.lit(rule.name).alias("rule"), "violations") for rule in by_table[table]]
            live = live.join(quarantined.select("id").distinct(), "id", "left_anti")
        live.write.mode("overwrite").parquet(os.path.join(target, "passed", table))
    return reduce(DataFrame.unionByName, counts)
