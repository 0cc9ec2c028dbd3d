"""Hand-computed cases for the date boundaries and report rules, on small built tables."""

import datetime as dt

from pyspark.sql import functions as F

from rentgrid.operators import areas, charges, leases
from rentgrid.plans import lifecycle, occupancy, rent_roll
from rentgrid.sources.tables import load_tables
from tests.builder import build

D = dt.date(2024, 6, 15)


def one_lease(**lease):
    base = dict(start=dt.date(2023, 1, 1), end=dt.date(2026, 12, 31))
    base.update(lease)
    return base


def test_lease_ending_on_the_date_is_not_active(spark):
    loc = build(spark, {"properties": [{}], "units": [{}], "tenants": [{}],
                        "leases": [one_lease(end=D), one_lease(end=D, month_to_month=True)],
                        "lease_units": [{"lease_id": 1, "unit_id": 1}, {"lease_id": 2, "unit_id": 1}]})
    t = load_tables(spark, loc)
    assert leases.active_lease_units(t, D).count() == 1
    assert {r.lease_id for r in leases.active_lease_units(t, D, ignore_end_date=True).collect()} == {1, 2}


def test_one_time_window_and_charge_end(spark):
    amounts = [{"recurring_charge_id": 1, "amount": 10.0, "frequency": "One Time", "effective_date": D - dt.timedelta(days=k)}
               for k in (0,)]
    rows = {"properties": [{}], "units": [{}], "tenants": [{}], "leases": [one_lease()],
            "lease_units": [{"lease_id": 1, "unit_id": 1}],
            "property_charge_controls": [{"item_id": "FEE", "base_rent": False}],
            "lease_recurring_charges": [{"lease_id": 1, "unit_id": 1, "order_entry_item_id": "FEE", "terminate_date": D}]}
    for days, expected in ((0, 0), (1, 1), (30, 1), (31, 0)):
        amounts[0]["effective_date"] = D - dt.timedelta(days=days)
        t = load_tables(spark, build(spark, {**rows, "lease_recurring_charge_amounts": amounts}))
        assert charges.current_charge_amounts(t, D).count() == expected, days


def test_weekly_rent_normalised(spark):
    loc = build(spark, {"properties": [{}], "units": [{}], "tenants": [{}], "leases": [one_lease()],
                        "lease_units": [{"lease_id": 1, "unit_id": 1}],
                        "property_charge_controls": [{"item_id": "RENT", "base_rent": True}],
                        "lease_recurring_charges": [{"lease_id": 1, "unit_id": 1, "order_entry_item_id": "RENT"}],
                        "lease_recurring_charge_amounts": [{"recurring_charge_id": 1, "amount": 120.0, "frequency": "Weekly",
                                                            "effective_date": dt.date(2024, 1, 1)}]})
    row = charges.normalised_lease_unit_charges(load_tables(spark, loc), D).first()
    assert abs(row.monthly_rent - 520.0) < 1e-9 and abs(row.annual_rent - 6240.0) < 1e-9


def test_shared_unit_and_area_history(spark):
    loc = build(spark, {"properties": [{}], "units": [{"total_square_footage": 900.0}], "tenants": [{}],
                        "unit_square_footage_items": [{"unit_id": 1, "value": 1000.0, "as_of_date": dt.date(2024, 1, 1)},
                                                      {"unit_id": 1, "value": 1100.0, "as_of_date": dt.date(2024, 7, 1)}],
                        "leases": [one_lease(), one_lease()],
                        "lease_units": [{"lease_id": 1, "unit_id": 1}, {"lease_id": 2, "unit_id": 1}]})
    t = load_tables(spark, loc)
    assert areas.unit_area_as_of(t, D).first().area == 1000.0
    rows = rent_roll.summarized_rent_roll(t, D).collect()
    assert sorted(r.allocated_area for r in rows) == [500.0, 500.0]


def test_mixed_deposits_double_occupancy_charges(spark):
    loc = build(spark, {"properties": [{}], "units": [{}], "tenants": [{}], "leases": [one_lease()],
                        "lease_units": [{"lease_id": 1, "unit_id": 1}],
                        "property_charge_controls": [{"item_id": "RENT", "base_rent": True}],
                        "lease_recurring_charges": [{"lease_id": 1, "unit_id": 1, "order_entry_item_id": "RENT"}],
                        "lease_recurring_charge_amounts": [{"recurring_charge_id": 1, "amount": 1000.0,
                                                            "effective_date": dt.date(2024, 1, 1)}],
                        "lease_deposits": [{"lease_id": 1, "unit_id": 1, "refundable": True},
                                           {"lease_id": 1, "unit_id": 1, "refundable": False}]})
    t = load_tables(spark, loc)
    roll = rent_roll.summarized_rent_roll(t, D).first()
    assert (roll.monthly_rent, roll.refundable) == (1000.0, "MANY")
    assert occupancy.occupancy_detail(t, D).first().rent == 2000.0


def _projection_case(spark, amounts, lease_end=None, start=dt.date(2023, 1, 1)):
    loc = build(spark, {"properties": [{}], "units": [{}], "tenants": [{}],
                        "leases": [one_lease(start=start, end=lease_end)],
                        "lease_units": [{"lease_id": 1, "unit_id": 1}],
                        "lease_recurring_charges": [{"lease_id": 1, "unit_id": 1, "order_entry_item_id": "RENT"}],
                        "lease_recurring_charge_amounts": [{"recurring_charge_id": 1, **a} for a in amounts]})
    return load_tables(spark, loc)


def test_vacancy_gap_months_and_years(spark):
    loc = build(spark, {"properties": [{}], "units": [{}], "tenants": [{}],
                        "leases": [one_lease(start=dt.date(2023, 1, 1), end=dt.date(2024, 1, 31)),
                                   one_lease(start=dt.date(2024, 5, 1), move_in=dt.date(2024, 5, 1), end=dt.date(2026, 1, 1))],
                        "lease_units": [{"lease_id": 1, "unit_id": 1}, {"lease_id": 2, "unit_id": 1}]})
    t = load_tables(spark, loc)
    # The prior lease is active on the period start, so its end is the previous lease end.
    row = lifecycle.move_ins(t, "2024-01-01", "2024-07-01").first()
    assert (row.previous_lease_end, row.gap_months, row.gap_years) == (dt.date(2024, 1, 31), 3, 0.25)


def test_straddling_move_out_is_included(spark):
    loc = build(spark, {"properties": [{}], "units": [{}], "tenants": [{}],
                        "leases": [one_lease(intended_move_out=dt.date(2024, 12, 20), actual_move_out=dt.date(2025, 2, 1),
                                             end=dt.date(2026, 1, 1))],
                        "lease_units": [{"lease_id": 1, "unit_id": 1}]})
    assert lifecycle.move_outs(load_tables(spark, loc), "2025-01-01", "2025-07-01").count() == 1


def test_soft_deleted_rows_change_nothing(spark, sf0001, tmp_path):
    from rentgrid.sources.schemas import RAW_SCHEMAS
    import os
    base = str(tmp_path)
    for name in RAW_SCHEMAS:
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        ghost = (df.withColumn("id", F.col("id") + F.lit(10 ** 15))
                 .withColumn("deleted_at", F.lit(dt.datetime(2020, 1, 1)).cast("timestamp")))
        df.unionByName(ghost).write.parquet(os.path.join(base, f"{name}.parquet"))
    a = rent_roll.summarized_rent_roll(load_tables(spark, sf0001), "2025-06-15")
    b = rent_roll.summarized_rent_roll(load_tables(spark, base), "2025-06-15")
    assert sorted(a.collect()) == sorted(b.collect())


def test_repartitioning_changes_nothing(spark, sf0001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(rent_roll.rent_roll_unit_summary(load_tables(spark, sf0001), "2025-06-15").collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    b = sorted(rent_roll.rent_roll_unit_summary(load_tables(spark, sf0001), "2025-06-15").collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (abs(u - v) <= 1e-6 * max(1, abs(u))) if isinstance(u, float) else u == v


def test_occupied_plus_vacant_is_total(spark, sf001):
    t = load_tables(spark, sf001)
    bad = (rent_roll.property_rent_summary(t, "2025-06-15")
           .where(F.abs(F.col("occupied_area") + F.col("vacant_area") - F.col("total_area")) > 1e-6)
           .count())
    assert bad == 0
    totals = occupancy.occupancy_totals(t, "2025-06-15")
    areas_by_property = (areas.unit_area_as_of(t, "2025-06-15")
                         .join(t.staged("properties").select("property_id"), "property_id")
                         .groupBy("property_id").agg(F.sum("area").alias("a")))
    bad = (totals.join(areas_by_property, "property_id")
           .where(F.abs(F.col("occupied_area") + F.col("vacant_area") - F.col("a")) > 1e-6).count())
    assert bad == 0
    roll = rent_roll.summarized_rent_roll(t, "2025-06-15")
    bad = (roll.groupBy("unit_id").agg(F.sum("allocated_area").alias("s"), F.first("area").alias("a"))
           .where(F.abs(F.col("s") - F.col("a")) > 1e-6).count())
    assert bad == 0
