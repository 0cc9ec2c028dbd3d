"""The command-line runner."""

import os

from rentgrid.__main__ import available_reports, main


def test_lists_reports(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "summarized_rent_roll" in out and "annual_budget" in out
    assert set(out) == set(available_reports())


def test_runs_a_report(spark, sf0001, tmp_path):
    out = str(tmp_path / "roll")
    assert main(["lease_list", sf0001, out, "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(out).count() > 0
    assert any(name.endswith(".csv") for name in os.listdir(out))
