"""The command line lists and runs named jobs."""

from __future__ import annotations

from cdcmart.__main__ import _registry, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "ad_mart_daily_load:" in out and "lineitem_daily_merge:" in out
    assert len(_registry()) >= 51


def test_run_a_report(spark, sf_small, tmp_path, capsys):
    out = str(tmp_path / "violations")
    assert main(["run", "staging_key_violations", "--source", sf_small, "--show", "5", "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["table_name", "id", "row_count"]


def test_day_refuses_an_open_interval_and_runs_a_closed_one(spark, sf_small, tmp_path):
    import pytest

    from cdcmart.plans.daily import IntervalNotClosed, run_day
    from cdcmart.plans.spec import bundled_spec_folder
    from cdcmart.sources.tables import TableSource

    src = TableSource(spark, sf_small)
    with pytest.raises(IntervalNotClosed):
        run_day(spark, src, bundled_spec_folder(), "2022-09-02 15:00", str(tmp_path / "a"),
                as_of="2022-09-03 15:30")
    assert main(["day", "--folder", bundled_spec_folder(), "--source", sf_small, "--interval-start",
                 "2022-09-02 15:00", "--output", str(tmp_path / "b"), "--as-of", "2022-09-03 16:00"]) == 0
    audit = spark.read.parquet(str(tmp_path / "b" / "m1_d_ad_unit_metrics_scheduler")).collect()
    assert len(audit) == 1 and audit[0].mart_count == audit[0].query_count
