"""Deposit facts per lease."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.sources.tables import LeasingTables


def deposit_facts(t: LeasingTables) -> DataFrame:
    """Per lease holding live deposits: count and which refundable values occur.

    `refundable_values` counts a deposit without the flag as not refundable.

    Aggregated before any join so a lease's deposits never multiply its rows.
    """
    return (t.staged("lease_deposits")
            .groupBy("lease_id")
            .agg(F.count(F.lit(1)).alias("deposits"),
                 F.bool_or(F.col("refundable") == F.lit(True)).alias("any_refundable"),
                 F.bool_or(F.col("refundable") == F.lit(False)).alias("any_not_refundable"),
                 F.count_distinct(F.coalesce("refundable", F.lit(False))).alias("refundable_values")))


def flags_from_facts(facts_prefix: str = "") -> list:
    has = F.when(F.col("deposits") > 0, F.lit("YES")).otherwise(F.lit("NO"))
    refundable = (F.when(F.col("any_refundable") & F.col("any_not_refundable"), F.lit("MANY"))
                  .when(F.col("any_refundable"), F.lit("YES"))
                  .otherwise(F.lit("NO")))
    return [has.alias("has_deposit"), refundable.alias("refundable")]


def lease_deposit_flags(t: LeasingTables) -> DataFrame:
    """Per live lease: has_deposit YES/NO; refundable MANY when both values occur, else YES or NO."""
    leases = t.staged("leases").select("lease_id")
    return (leases.join(deposit_facts(t), "lease_id", "left")
            .select("lease_id", *flags_from_facts()))
