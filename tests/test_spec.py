"""YAML merge specs: required fields, optional job key, dependency order."""

from __future__ import annotations

from datetime import datetime

import pytest
import yaml

from cdcmart.plans.daily import run_day
from cdcmart.plans.spec import (
    SpecError,
    bundled_spec_folder,
    catch_up,
    load_spec_folder,
    parse_spec,
    run_spec,
    run_spec_folder,
)
from cdcmart.sources.schemas import LINEITEM
from cdcmart.sources.tables import TableSource


def _spec(**over):
    base = yaml.safe_load("""
pipeline_type: merge_upsert
pipeline_key: demo
pipeline_dag_configs:
  start_date: 2022-09-01 15:00:00
  schedule_interval: "0 15 * * *"
  default_args: {retries: 1}
merge_upsert:
  destination_table: ad_lineitem
  staging_table: ad_lineitem_staging
  unique_keys: [id]
""")
    base.update(over)
    return base


def test_parse_daily_spec():
    spec = parse_spec(_spec(execution_delay_seconds=3600))
    assert spec.job_name == "merge_upsert_demo"
    assert spec.schedule.origin == datetime(2022, 9, 1, 15)
    assert spec.delay.total_seconds() == 3600
    assert spec.unique_keys == ("id",)


def test_job_key_is_optional():
    data = _spec()
    del data["pipeline_key"]
    assert parse_spec(data).job_name == "merge_upsert"


@pytest.mark.parametrize("field", ["pipeline_type", "pipeline_dag_configs", "merge_upsert"])
def test_missing_required_field_fails(field):
    data = _spec()
    del data[field]
    with pytest.raises(SpecError):
        parse_spec(data)


def test_missing_nested_field_fails():
    data = _spec()
    del data["merge_upsert"]["unique_keys"]
    with pytest.raises(SpecError):
        parse_spec(data)


def test_hourly_and_bad_schedules():
    data = _spec()
    data["pipeline_dag_configs"]["schedule_interval"] = "0 * * * *"
    data["pipeline_dag_configs"]["start_date"] = "2022-09-01 00:00:00"
    assert parse_spec(data).schedule.step.total_seconds() == 3600
    data["pipeline_dag_configs"]["schedule_interval"] = "*/5 * * * *"
    with pytest.raises(SpecError):
        parse_spec(data)


def test_bundled_specs_run_line_items_first():
    specs = load_spec_folder(bundled_spec_folder())
    assert [s.destination for s in specs] == ["ad_lineitem", "ad_unit"]
    assert specs[1].depends_on == (specs[0].job_name,)


def _folder(tmp_path, *specs):
    for i, spec in enumerate(specs):
        (tmp_path / f"{i}.yaml").write_text(yaml.safe_dump(spec))
    return str(tmp_path)


def _unit(**over):
    merge = {"destination_table": "ad_unit", "staging_table": "ad_unit_staging", "unique_keys": ["id"]}
    return _spec(merge_upsert=merge, **over)


def test_specs_without_a_job_key_all_run(spark, sf_small, tmp_path):
    (tmp_path / "specs").mkdir()
    specs = _folder(tmp_path / "specs", _spec(pipeline_key=None), _unit(pipeline_key=None))
    rows = run_spec_folder(spark, specs, TableSource(spark, sf_small), datetime(2022, 9, 2, 15), str(tmp_path / "out"))
    assert sorted(r.destination for r in rows.collect()) == ["ad_lineitem", "ad_unit"]


def test_an_ended_spec_does_not_stop_the_others(spark, sf_small, tmp_path):
    (tmp_path / "specs").mkdir()
    ended = _spec()
    ended["pipeline_dag_configs"]["end_date"] = datetime(2022, 9, 1, 15)
    specs = _folder(tmp_path / "specs", ended, _unit(pipeline_key="other"))
    rows = run_spec_folder(spark, specs, TableSource(spark, sf_small), datetime(2022, 9, 2, 15), str(tmp_path / "out"))
    assert [r.destination for r in rows.collect()] == ["ad_unit"]


def test_a_day_runs_every_hour_of_an_hourly_spec(spark, sf_small, tmp_path):
    (tmp_path / "specs").mkdir()
    hourly = _unit(pipeline_key="hourly")
    hourly["pipeline_dag_configs"]["schedule_interval"] = "0 * * * *"
    source, start = TableSource(spark, sf_small), datetime(2022, 9, 2, 15)
    day = run_day(spark, source, _folder(tmp_path / "specs", _spec(), hourly), start, str(tmp_path / "mixed"))
    merged = spark.read.parquet(day.merges["ad_unit"].outputs.target)
    whole = run_day(spark, source, bundled_spec_folder(), start, str(tmp_path / "daily"))
    expected = spark.read.parquet(whole.merges["ad_unit"].outputs.target)
    assert sorted(map(str, merged.collect())) == sorted(map(str, expected.collect()))


def _changes(spark, rows):
    return spark.createDataFrame([(i, v, None, datetime(2022, 9, day, hour)) for i, v, day, hour in rows], LINEITEM.schema)


@pytest.fixture(scope="module")
def two_feeds(spark, tmp_path_factory):
    """A dimension with two staging tables and the specs that merge them, the second after the first."""
    root = tmp_path_factory.mktemp("feeds")
    tables = {
        "ad_lineitem": [(1, "old", 2, 1), (2, "old", 2, 20), (3, "old", 3, 20)],
        "changes_a": [(1, "a", 2, 10), (2, "a", 2, 16), (4, "a", 3, 17), (4, "a2", 4, 16), (5, "much too long to merge", 2, 17)],
        "changes_b": [(1, "b", 2, 9), (2, "b", 2, 15), (4, "b", 3, 16), (6, "b", 3, 16)],
    }
    for name, rows in tables.items():
        _changes(spark, rows).write.parquet(f"{root}/{name}.parquet")
    (root / "specs").mkdir()
    specs = []
    for key, after in (("b", ["merge_upsert_a"]), ("a", [])):
        merge = {"destination_table": "ad_lineitem", "staging_table": f"changes_{key}", "unique_keys": ["id"]}
        specs.append(_spec(pipeline_key=key, merge_upsert=merge, upstream_dependencies=[{"dag_id": d} for d in after]))
    return TableSource(spark, str(root)), _folder(root / "specs", *specs)


def test_specs_of_one_destination_build_on_each_other(spark, two_feeds, tmp_path):
    source, folder = two_feeds
    audits = run_spec_folder(spark, folder, source, datetime(2022, 9, 2, 15), str(tmp_path)).collect()
    assert [(r.staging_count, r.query_count) for r in audits] == [(1, 1), (1, 1)]
    merged = spark.read.parquet(f"{tmp_path}/1-merge_upsert_b/ad_lineitem").collect()
    assert {r.id: r.revenue_type for r in merged} == {1: "old", 2: "b", 3: "old"}


def test_catching_up_equals_taking_turns_in_every_interval(spark, two_feeds, tmp_path):
    source, folder = two_feeds
    caught = catch_up(spark, load_spec_folder(folder), source, datetime(2022, 9, 5, 15), str(tmp_path / "once"))
    turns, audits = source, []
    for day in (1, 2, 3, 4):
        for spec in load_spec_folder(folder):
            r = run_spec(spark, spec, turns, datetime(2022, 9, day, 15), str(tmp_path / f"{day}{spec.job_name}"))
            turns = turns.moved({spec.destination: r.outputs.target, spec.staging: r.outputs.residual})
            audits.append((r.staging_count, r.query_count, r.started_at, r.end_at))
    assert sorted(caught.source.read("ad_lineitem").collect()) == sorted(turns.read("ad_lineitem").collect())
    assert {r.id: r.revenue_type for r in turns.read("ad_lineitem").collect()} == {1: "b", 2: "b", 3: "old", 4: "a2", 6: "b"}
    assert sorted(tuple(r)[1:] for r in caught.audits.collect()) == sorted(audits)
    assert spark.read.parquet(caught.source.location("changes_a")).isEmpty()
