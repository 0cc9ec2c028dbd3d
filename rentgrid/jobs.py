"""Standard report runs: each job reads the leasing tables under a folder and
returns one report as a DataFrame, with the parameters of the standard run.

Every job has the signature `job(spark, location)`; `location` is the folder
holding `<table>.parquet` for each leasing table, or the opened tables, such as
`load_tables(spark, folder).scoped(company_id=1)` for the report of one company;
staging and validation take a folder.  The reporting dates below
are those of the standard run; the report functions in `rentgrid.plans` and
`rentgrid.operators` take any dates.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from rentgrid.operators import areas, charges, deposits, leases, ordering
from rentgrid.params import add_months
from rentgrid.plans import (abstract, deposits as deposit_reports, exceptions, lease_terms, lifecycle, occupancy, pick_lists,
                            portfolio, rent_history, rent_roll, report_book, revenue, sales, staging)
from rentgrid.session import scratch_path
from rentgrid.sources import feeds
from rentgrid.sources.feeds import unit_status_feed_from_units
from rentgrid.sources.tables import LeasingTables, load_tables

# As-of date of the standard point-in-time reports.
REPORT_DATE = dt.date(2025, 6, 15)
# Year of the monthly occupancy trend.
TREND_YEAR = 2024
# First year of the revenue projections, and their length in years.
PROJECTION_YEAR = 2026
PROJECTION_YEARS = 5
# First month of the annual budget.
BUDGET_DATE = dt.date(2025, 7, 1)
# Move-in and move-out period [start, end).
MOVE_PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 7, 1))
# Lease expiration range [start, end], both days included.
EXPIRY_RANGE = (dt.date(2025, 7, 1), dt.date(2027, 6, 30))


def _t(spark: SparkSession, location: str | LeasingTables) -> LeasingTables:
    return location if isinstance(location, LeasingTables) else load_tables(spark, location)


# ---- building blocks -------------------------------------------------------

def active_lease_units(spark: SparkSession, location: str) -> DataFrame:
    """Lease-unit pairs in force on the report date under the standard rule."""
    return leases.active_lease_units(_t(spark, location), REPORT_DATE)


def detailed_active_lease_units(spark: SparkSession, location: str) -> DataFrame:
    """Lease-unit pairs in force on the report date under the detailed rule."""
    return leases.detailed_active_lease_units(_t(spark, location), REPORT_DATE)


def unit_area_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Each live unit's area on the report date."""
    return areas.unit_area_as_of(_t(spark, location), REPORT_DATE)


def unit_area_share(spark: SparkSession, location: str) -> DataFrame:
    """Each live unit's area as a share of its property on the report date."""
    return areas.unit_area_share(_t(spark, location), REPORT_DATE)


def current_charge_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Charge amounts in force on the report date, classed as base rent or other."""
    return charges.current_charge_amounts(_t(spark, location), REPORT_DATE)


def normalised_lease_unit_charges(spark: SparkSession, location: str) -> DataFrame:
    """Monthly and annual rent and other charges per active lease-unit."""
    return charges.normalised_lease_unit_charges(_t(spark, location), REPORT_DATE)


def lease_deposit_flags(spark: SparkSession, location: str) -> DataFrame:
    """Per lease: holds a deposit, and whether deposits are refundable."""
    return deposits.lease_deposit_flags(_t(spark, location))


def future_rent_steps(spark: SparkSession, location: str) -> DataFrame:
    """Base-rent steps after the report date on active lease-units."""
    return charges.future_rent_steps(_t(spark, location), REPORT_DATE)


def unit_prior_occupancy(spark: SparkSession, location: str) -> DataFrame:
    """Per unit: latest known end among leases in force on the report date."""
    return leases.unit_prior_occupancy(_t(spark, location), REPORT_DATE)


def leases_live_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Leases as they stood on the report date, deletions after it undone."""
    return leases.leases_live_as_of(_t(spark, location), REPORT_DATE)


# ---- rent rolls --------------------------------------------------------------

def summarized_rent_roll(spark: SparkSession, location: str) -> DataFrame:
    """The flagship rent roll on the report date."""
    return rent_roll.summarized_rent_roll(_t(spark, location), REPORT_DATE)


def rent_roll_unit_summary(spark: SparkSession, location: str) -> DataFrame:
    return rent_roll.rent_roll_unit_summary(_t(spark, location), REPORT_DATE)


def rent_roll_kpis(spark: SparkSession, location: str) -> DataFrame:
    return rent_roll.rent_roll_kpis(_t(spark, location), REPORT_DATE)


def rent_roll_property_subtotals(spark: SparkSession, location: str) -> DataFrame:
    return rent_roll.rent_roll_property_subtotals(_t(spark, location), REPORT_DATE)


def rent_roll_increases(spark: SparkSession, location: str) -> DataFrame:
    return rent_roll.rent_roll_increases(_t(spark, location), REPORT_DATE)


def detailed_rent_roll(spark: SparkSession, location: str) -> DataFrame:
    """Detailed rent roll: unit x lease x current charge x later step x invoiced deposit."""
    return rent_roll.detailed_rent_roll(_t(spark, location), REPORT_DATE)


def detailed_rent_roll_totals(spark: SparkSession, location: str) -> DataFrame:
    return rent_roll.detailed_rent_roll_totals(_t(spark, location), REPORT_DATE)


def property_rent_summary(spark: SparkSession, location: str) -> DataFrame:
    return rent_roll.property_rent_summary(_t(spark, location), REPORT_DATE)


# ---- occupancy ---------------------------------------------------------------

def occupancy_detail(spark: SparkSession, location: str) -> DataFrame:
    return occupancy.occupancy_detail(_t(spark, location), REPORT_DATE)


def occupancy_summary(spark: SparkSession, location: str) -> DataFrame:
    return occupancy.occupancy_summary(_t(spark, location), REPORT_DATE)


def occupancy_totals(spark: SparkSession, location: str) -> DataFrame:
    return occupancy.occupancy_totals(_t(spark, location), REPORT_DATE)


def occupancy_portfolio_totals(spark: SparkSession, location: str) -> DataFrame:
    """The occupancy totals of all properties together."""
    return occupancy.occupancy_totals(_t(spark, location), REPORT_DATE, per_property=False)


def portfolio_occupancy(spark: SparkSession, location: str) -> DataFrame:
    """Occupancy of the portfolio, each company and each entity."""
    return occupancy.portfolio_occupancy(_t(spark, location), REPORT_DATE)


def occupancy_monthly_trend(spark: SparkSession, location: str) -> DataFrame:
    return occupancy.occupancy_monthly_trend(_t(spark, location), occupancy.month_ends(TREND_YEAR))


def natural_unit_order(spark: SparkSession, location: str) -> DataFrame:
    return ordering.natural_unit_order(_t(spark, location).staged("units"))


# ---- portfolio analytics -------------------------------------------------------

def tenant_rent_concentration(spark: SparkSession, location: str) -> DataFrame:
    return portfolio.tenant_rent_concentration(_t(spark, location), REPORT_DATE)


def weighted_lease_term(spark: SparkSession, location: str) -> DataFrame:
    return portfolio.weighted_lease_term(_t(spark, location), REPORT_DATE)


def expiring_rent_by_year(spark: SparkSession, location: str) -> DataFrame:
    return portfolio.expiring_rent_by_year(_t(spark, location), REPORT_DATE)


def approx_rent_per_area_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return portfolio.approx_rent_per_area_quantiles(_t(spark, location), REPORT_DATE)


def approx_distinct_tenants(spark: SparkSession, location: str) -> DataFrame:
    return portfolio.approx_distinct_tenants(_t(spark, location), REPORT_DATE)


def occupancy_cost_ratio(spark: SparkSession, location: str) -> DataFrame:
    return portfolio.occupancy_cost_ratio(_t(spark, location), REPORT_DATE)


def unit_vacancy_gaps(spark: SparkSession, location: str) -> DataFrame:
    return portfolio.unit_vacancy_gaps(_t(spark, location))


def rent_roll_changes(spark: SparkSession, location: str) -> DataFrame:
    """How the rent roll moved in the year before the report date."""
    return rent_history.rent_roll_changes(_t(spark, location), add_months(REPORT_DATE, -12), REPORT_DATE)


def releasing_spreads(spark: SparkSession, location: str) -> DataFrame:
    return rent_history.releasing_spreads(_t(spark, location))


def straight_line_rent(spark: SparkSession, location: str) -> DataFrame:
    return rent_history.straight_line_rent(_t(spark, location))


def billing_exceptions(spark: SparkSession, location: str) -> DataFrame:
    return exceptions.billing_exceptions(_t(spark, location), REPORT_DATE)


def lease_critical_dates(spark: SparkSession, location: str) -> DataFrame:
    """What falls due on active leases in the twelve months after the report date."""
    t = _t(spark, location)
    controls, _ = lease_terms.landed_cpi(spark, t.location, t.stood)
    return exceptions.lease_critical_dates(t, REPORT_DATE, add_months(REPORT_DATE, 12), controls)


# ---- report book -------------------------------------------------------------

def _book_dates() -> report_book.BookDates:
    return report_book.BookDates(REPORT_DATE, EXPIRY_RANGE, PROJECTION_YEAR, BUDGET_DATE, PROJECTION_YEARS)


def company_report_book(spark: SparkSession, location: str) -> DataFrame:
    """Issues the report book of every company in a new run folder; returns its control totals."""
    return report_book.issue_book(_t(spark, location), _run_folder(spark, "book"), _book_dates())


def report_restatements(spark: SparkSession, location: str) -> DataFrame:
    """How the book's reports read now against how they read on the report date."""
    return report_book.report_restatements(_t(spark, location), REPORT_DATE, _book_dates())


# ---- sales -------------------------------------------------------------------

def sales_restatements(spark: SparkSession, location: str) -> DataFrame:
    return sales.sales_restatements(_t(spark, location))


def monthly_sales_by_lease(spark: SparkSession, location: str) -> DataFrame:
    return sales.monthly_sales_by_lease(_t(spark, location))


def dedupe_sales_entries(spark: SparkSession, location: str) -> DataFrame:
    return sales.dedupe_sales_entries(_t(spark, location))


def sales_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Twelve-month sales forecast per lease with a percentage-rent rule, from the report date."""
    return sales.sales_forecast(_t(spark, location), REPORT_DATE)


def missing_sales(spark: SparkSession, location: str) -> DataFrame:
    return sales.missing_sales(_t(spark, location), REPORT_DATE)


# ---- revenue and budget ------------------------------------------------------

def monthly_charge_series(spark: SparkSession, location: str) -> DataFrame:
    """Projected charges per lease, item, unit and month over the projection years."""
    return revenue.monthly_charge_series(
        _t(spark, location), dt.date(PROJECTION_YEAR, 1, 1),
        dt.date(PROJECTION_YEAR + PROJECTION_YEARS - 1, 12, 1))


def monthly_revenue_projection(spark: SparkSession, location: str) -> DataFrame:
    return revenue.monthly_revenue_projection(_t(spark, location), PROJECTION_YEAR)


def five_year_revenue_projection(spark: SparkSession, location: str) -> DataFrame:
    return revenue.five_year_revenue_projection(_t(spark, location), PROJECTION_YEAR, PROJECTION_YEARS)


def projection_property_totals(spark: SparkSession, location: str) -> DataFrame:
    return revenue.projection_property_totals(_t(spark, location), PROJECTION_YEAR, PROJECTION_YEARS)


def annual_budget(spark: SparkSession, location: str) -> DataFrame:
    return revenue.annual_budget(_t(spark, location), BUDGET_DATE)


# ---- lease lifecycle -----------------------------------------------------------

def move_ins(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.move_ins(_t(spark, location), *MOVE_PERIOD)


def move_outs(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.move_outs(_t(spark, location), *MOVE_PERIOD)


def move_in_kpis(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.move_in_kpis(_t(spark, location), *MOVE_PERIOD)


def move_out_kpis(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.move_out_kpis(_t(spark, location), *MOVE_PERIOD)


def lease_expirations(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.lease_expirations(_t(spark, location), *EXPIRY_RANGE)


def expiration_schedule(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.expiration_schedule(_t(spark, location), *EXPIRY_RANGE)


def lease_list(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.lease_list(_t(spark, location))


def lease_list_kpis(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.lease_list_kpis(_t(spark, location))


def lease_headers(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.lease_headers(_t(spark, location))


def charge_schedule(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.charge_schedule(_t(spark, location), REPORT_DATE)


def letters_of_credit(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.letters_of_credit(_t(spark, location))


# ---- pick lists ----------------------------------------------------------------

def entities(spark: SparkSession, location: str) -> DataFrame:
    return pick_lists.entities(_t(spark, location))


def property_types(spark: SparkSession, location: str) -> DataFrame:
    return pick_lists.property_types(_t(spark, location))


def property_names(spark: SparkSession, location: str) -> DataFrame:
    return pick_lists.property_names(_t(spark, location))


def property_areas(spark: SparkSession, location: str) -> DataFrame:
    return pick_lists.property_areas(_t(spark, location))


def lease_statuses(spark: SparkSession, location: str) -> DataFrame:
    return pick_lists.lease_statuses(_t(spark, location))


def month_to_month_values(spark: SparkSession, location: str) -> DataFrame:
    return pick_lists.month_to_month_values(_t(spark, location))


def charge_items(spark: SparkSession, location: str) -> DataFrame:
    return pick_lists.charge_items(_t(spark, location), REPORT_DATE)


def pick_list_choices(spark: SparkSession, location: str) -> DataFrame:
    """Every pick list's values with the earlier choices under which they occur."""
    return pick_lists.pick_list_choices(_t(spark, location), REPORT_DATE)


def floor_plans(spark: SparkSession, location: str) -> DataFrame:
    return pick_lists.floor_plans(_t(spark, location))


def area_types(spark: SparkSession, location: str) -> DataFrame:
    return pick_lists.area_types(_t(spark, location))


def lease_names(spark: SparkSession, location: str) -> DataFrame:
    return pick_lists.lease_names(_t(spark, location))


def deposit_types(spark: SparkSession, location: str) -> DataFrame:
    return pick_lists.deposit_types(_t(spark, location))


# ---- staging and validation --------------------------------------------------

def _run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for this run under the session's shared checkpoint location."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def stage_sources(spark: SparkSession, location: str) -> DataFrame:
    """Stage every landed table into a new run folder; one row of counts per table."""
    return staging.stage_sources(spark, location, _run_folder(spark, "staged"))


def publish_staged_views(spark: SparkSession, location: str) -> DataFrame:
    """Stage the tables, then publish them as stg_<table> views; one row per view."""
    target = _run_folder(spark, "staged")
    staging.stage_sources(spark, location, target).collect()
    return staging.publish_staged_views(spark, target)


def validate_sources(spark: SparkSession, location: str) -> DataFrame:
    """Check references and domain rules; quarantine violating rows in a new run folder."""
    return staging.validate_sources(spark, location, _run_folder(spark, "validated"))


# ---- unit status, deposits and abstracts -------------------------------------

def unit_statuses(spark: SparkSession, location: str) -> DataFrame:
    """Unit status values present (served from the units table when no feed is landed)."""
    return unit_status_feed_from_units(_t(spark, location)).select("status").distinct()


def unit_status_filter(spark: SparkSession, location: str) -> DataFrame:
    """The summarized rent roll restricted to units whose status is 'active', matched by unit name."""
    t = _t(spark, location)
    return rent_roll.summarized_rent_roll_by_unit_status(t, REPORT_DATE, unit_status_feed_from_units(t))


def lease_deposit_list(spark: SparkSession, location: str) -> DataFrame:
    """Deposits per lease with type, refundable flag, invoice and refund sum."""
    t = _t(spark, location)
    return deposit_reports.lease_deposit_list(t, feeds.deposit_feeds(t)[1])


def deposit_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Invoiced deposits with their invoice, payments, refunds and balance."""
    t = _t(spark, location)
    return deposit_reports.deposit_ledger(t, *feeds.deposit_feeds(t))


def deposit_totals(spark: SparkSession, location: str) -> DataFrame:
    """The deposit ledger summed by property."""
    return deposit_reports.deposit_totals(deposit_ledger(spark, location))


def rent_roll_deposit_balance(spark: SparkSession, location: str) -> DataFrame:
    """The rent roll's units with the deposit balance of each lease on the unit of its first deposit."""
    t = _t(spark, location)
    invoices, refunds = feeds.deposit_feeds(t)
    balances = deposit_reports.lease_deposit_balances(t, feeds.totals_by_lease(invoices), refunds)
    roll = rent_roll.summarized_rent_roll(t, REPORT_DATE).select("property_id", "unit_id", "unit_name", "lease_id")
    return deposit_reports.rent_roll_deposit_balance(roll, balances)


def late_charge_terms(spark: SparkSession, location: str) -> DataFrame:
    """Late-fee policies of the leases with their steps."""
    t = _t(spark, location)
    return lease_terms.late_charge_terms(t, *lease_terms.landed_late_charges(spark, t.location, t.stood))


def cpi_adjustments(spark: SparkSession, location: str) -> DataFrame:
    """The latest price-index adjustment of each indexed charge."""
    t = _t(spark, location)
    return lease_terms.cpi_adjustments(t, *lease_terms.landed_cpi(spark, t.location, t.stood), REPORT_DATE)


def lease_abstract(spark: SparkSession, location: str) -> DataFrame:
    """Nested lease abstracts on the report date from the landed tables."""
    return abstract.lease_abstract(_t(spark, location), REPORT_DATE)
