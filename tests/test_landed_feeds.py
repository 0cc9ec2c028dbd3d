"""Reports over the landed late-fee, price-index, refund and invoice tables."""

import pytest
from pyspark.sql import functions as F

from rentgrid import jobs
from rentgrid.session import checkpoint_location


def test_price_index_change(spark, sf001):
    df = jobs.cpi_adjustments(spark, sf001)
    assert df.count() > 0
    assert df.where(F.abs(F.col("change_pct") - F.col("adjustment") / F.col("previous_amount").cast("double")) > 1e-9).count() == 0


def test_every_live_step_of_a_live_lease_shows(spark, sf001):
    policies = spark.read.parquet(f"{sf001}/lease_late_charges.parquet").where("deleted_at is null")
    steps = policies.select("lease_id", F.explode("steps").alias("s")).where("s.deleted_at is null").select("lease_id", "s.id").distinct()
    shown = jobs.late_charge_terms(spark, sf001).where("step_id is not null")
    live = shown.select("lease_id").distinct()
    assert shown.count() == steps.join(live, "lease_id").count() > 0


def test_deposit_totals_add_up_to_the_ledger(spark, sf001):
    ledger = jobs.deposit_ledger(spark, sf001).agg(F.count("*").alias("n"), F.sum("balance").alias("b"), F.sum("refunded_amount").alias("r")).first()
    totals = jobs.deposit_totals(spark, sf001).agg(F.sum("deposits").alias("n"), F.sum("balance").alias("b")).first()
    assert ledger.n == totals.n > 0 and abs(ledger.b - totals.b) < 1e-6 * abs(ledger.b) and ledger.r > 0


def test_deposit_balance_shows_once_for_each_lease(spark, sf001):
    shown = jobs.rent_roll_deposit_balance(spark, sf001).where("deposit_balance is not null")
    assert shown.count() > 0 and shown.groupBy("lease_id").count().where("count > 1").count() == 0


def test_a_cluster_needs_a_shared_folder(spark):
    assert checkpoint_location(spark)

    class Elsewhere:
        class conf:
            get = staticmethod(lambda name, default=None: default)

        class sparkContext:
            master = "spark://host:7077"
            getConf = staticmethod(lambda: Elsewhere.conf)
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_location(Elsewhere)
