"""The period-end report book: the main reports of every company, issued together or not at all.

`issue_book` writes each report once, with its rows apart for each company, into a folder of this issue.  It reads
the written rows back, checks them against what was counted and summed while they were written, and only then adds
the issue to the list in `issues`.  That list is what readers go by, so a run that stops half way leaves the book
before it in place, whole.  Superseded issues stay until the storage's own retention removes them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rentgrid.plans.deposits import deposit_ledger
from rentgrid.plans.lifecycle import lease_expirations
from rentgrid.plans.occupancy import occupancy_detail
from rentgrid.plans.rent_roll import summarized_rent_roll
from rentgrid.plans.revenue import annual_budget, five_year_revenue_projection
from rentgrid.sources.feeds import deposit_feeds
from rentgrid.sources.tables import LeasingTables, to_int

# The key of each report's rows, and the columns that its control total adds up.
REPORTS: dict[str, tuple[list[str], list[str]]] = {
    "summarized_rent_roll": (["unit_id", "lease_id"], ["annual_rent"]),
    "occupancy_detail": (["unit_id", "lease_id"], ["allocated_occupied_area"]),
    "lease_expirations": (["lease_id", "unit_id"], ["base_area"]),
    "five_year_revenue_projection": (["property_id", "lease_id"], ["total"]),
    "annual_budget": (["item_id", "lease_id", "property_id"], [f"month_{k:02d}" for k in range(1, 13)]),
    "deposit_ledger": (["deposit_id"], ["balance"]),
}


class ControlTotalMismatch(RuntimeError):
    """The rows read back from a new book are not those that were written."""


@dataclass(frozen=True)
class BookDates:
    """The dates of a book's reports."""

    as_of: dt.date
    expiry_range: tuple[dt.date, dt.date]
    first_year: int
    budget_date: dt.date
    years: int = 5


def book_reports(t: LeasingTables, dates: BookDates, statuses=None, month_to_month: bool | None = None) -> dict[str, DataFrame]:
    """The reports of the book by name, over the companies, entities and properties that `t` is scoped to.

    `statuses` and `month_to_month` choose the leases of the projection and the budget.
    """
    choices = dict(statuses=statuses, month_to_month=month_to_month)
    return {
        "summarized_rent_roll": summarized_rent_roll(t, dates.as_of),
        "occupancy_detail": occupancy_detail(t, dates.as_of),
        "lease_expirations": lease_expirations(t, *dates.expiry_range),
        "five_year_revenue_projection": five_year_revenue_projection(t, dates.first_year, dates.years, **choices),
        "annual_budget": annual_budget(t, dates.budget_date, **choices),
        "deposit_ledger": deposit_ledger(t, *deposit_feeds(t)),
    }


def with_company(t: LeasingTables, rows: DataFrame) -> DataFrame:
    """Adds the company of each row's property, deleted properties included."""
    owners = t.landed("properties").select(F.col("id").alias("property_id"), to_int(F.col("company_relation_id")).alias("company_id"))
    return rows.drop("company_id").join(owners, "property_id", "left")


def row_value(report: str) -> Column:
    """What a row adds to its report's control total."""
    return reduce(Column.__add__, [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in REPORTS[report][1]])


def _companies(t: LeasingTables) -> DataFrame:
    """Every company with a live property beside every report, so that empty reports show too."""
    names = F.array(*[F.lit(name) for name in REPORTS])
    return t.staged("properties").select("company_id").distinct().select("company_id", F.explode(names).alias("report"))


def control_totals(companies: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """(company_id, report, row_count, leases, total) of report rows that carry their company."""
    counted = [rows.groupBy("company_id").agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("lease_id").alias("leases"),
                                              F.sum(row_value(name)).alias("total")).withColumn("report", F.lit(name))
               for name, rows in reports.items()]
    sums = companies.join(reduce(DataFrame.unionByName, counted), ["company_id", "report"], "full")
    zero = F.lit(0).cast("long")
    return sums.select("company_id", "report", F.coalesce("row_count", zero).alias("row_count"), F.coalesce("leases", zero).alias("leases"),
                       F.coalesce("total", F.lit(0.0)).alias("total"))


def _rows_path(target: str, issue: str, report: str) -> str:
    return os.path.join(target, "reports", report, issue)


def write_report(rows: DataFrame, report: str, path: str) -> dict:
    """Writes a report's rows apart for each company; returns their count and total as seen while writing."""
    seen = Observation()
    (rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_value(report)), F.lit(0.0)).alias("total"))
     .write.partitionBy("company_id").parquet(path))
    return seen.get


def read_report(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The rows of a written report, with the columns and types that it had."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def check_totals(totals: DataFrame, seen: dict[str, dict]) -> None:
    """Fails unless the companies' totals add up to what was seen while writing."""
    sums = {r.report: r for r in totals.groupBy("report").agg(F.sum("row_count").alias("rows"), F.sum("total").alias("total")).collect()}
    wrong = [name for name, want in seen.items() if sums[name].rows != want["rows"]
             or abs(sums[name].total - want["total"]) > 0.01 + 1e-9 * abs(want["total"])]
    if wrong:
        raise ControlTotalMismatch(f"rows read back differ from those written: {', '.join(wrong)}")


def issue_book(t: LeasingTables, target: str, dates: BookDates, statuses=None, month_to_month: bool | None = None) -> DataFrame:
    """Builds, writes, checks and issues a book in the folder `target`; returns its control totals.

    The new book takes the place of the one issued before it.  Running it again on the same tables gives the same
    rows.  `t` may be scoped to companies, entities or properties.
    """
    issue, written, seen = uuid.uuid4().hex, {}, {}
    for name, report in book_reports(t, dates, statuses, month_to_month).items():
        rows, path = with_company(t, report), _rows_path(target, issue, name)
        seen[name] = write_report(rows, name, path)
        written[name] = read_report(t.spark, path, rows) if seen[name]["rows"] else rows.limit(0)
    totals = control_totals(_companies(t), written)
    check_totals(totals, seen)
    # One file, so that the issue appears in one step.
    entry = totals.select(F.lit(issue).alias("issue"), F.current_timestamp().alias("issued_at"), "*")
    entry.coalesce(1).write.mode("append").parquet(os.path.join(target, "issues"))
    return issued_totals(t.spark, target)


def _latest_issue(spark: SparkSession, target: str) -> tuple[DataFrame, str]:
    issues = spark.read.parquet(os.path.join(target, "issues"))
    return issues, issues.agg(F.max(F.struct("issued_at", "issue")).alias("last")).first().last.issue


def issued_totals(spark: SparkSession, target: str) -> DataFrame:
    """The control totals of the book in force."""
    issues, issue = _latest_issue(spark, target)
    return issues.where(F.col("issue") == issue).select("company_id", "report", "row_count", "leases", "total")


def issued_report(spark: SparkSession, target: str, report: str, company_id: int | None = None) -> DataFrame:
    """The rows of a report in the book in force, of one company or all."""
    rows = spark.read.parquet(_rows_path(target, _latest_issue(spark, target)[1], report))
    return rows if company_id is None else rows.where(F.col("company_id") == company_id)


def report_restatements(t: LeasingTables, issued, dates: BookDates) -> DataFrame:
    """How the book's reports read today against how they read on the day `issued`, by company.

    Rows deleted since then are put back for the first reading.  `rows_gone` counts rows whose key is in the reports
    of then only, `rows_added` those of now only.
    """
    sides = {"then": book_reports(t.as_it_stood(issued), dates), "now": book_reports(t, dates)}
    found = []
    for name, (keys, _) in REPORTS.items():
        both = reduce(DataFrame.unionByName, [with_company(t, reports[name]).select("company_id", *keys, row_value(name).alias("value"), F.lit(side).alias("side"))
                                              for side, reports in sides.items()])
        per_key = both.groupBy("company_id", *keys).agg(*[a for side in sides for a in (
            F.count_if(F.col("side") == side).alias(f"rows_{side}"), F.sum(F.when(F.col("side") == side, F.col("value"))).alias(f"total_{side}"))])
        zero = F.lit(0.0)
        found.append(per_key.groupBy("company_id").agg(
            F.sum("rows_then").alias("rows_then"), F.sum("rows_now").alias("rows_now"),
            F.sum(F.when(F.col("rows_now") == 0, F.col("rows_then")).otherwise(0)).alias("rows_gone"),
            F.sum(F.when(F.col("rows_then") == 0, F.col("rows_now")).otherwise(0)).alias("rows_added"),
            F.coalesce(F.sum("total_then"), zero).alias("total_then"), F.coalesce(F.sum("total_now"), zero).alias("total_now"),
        ).withColumn("report", F.lit(name)))
    companies = _companies(t).union(_companies(t.as_it_stood(issued))).distinct()
    rows = companies.join(reduce(DataFrame.unionByName, found), ["company_id", "report"], "full")
    counts = ["rows_then", "rows_now", "rows_gone", "rows_added"]
    return rows.select("company_id", "report", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                       *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("total_then", "total_now")])
