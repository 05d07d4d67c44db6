"""Streaming merge and mart: split-invariant, restartable, equal to batch."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from cdcmart import LINEITEM
from cdcmart.functions.intervals import Interval, Schedule
from cdcmart.operators.mart import build_mart
from cdcmart.operators.merge import STAGED_FLAG, fold
from cdcmart.plans.jobs import run_mart_load
from cdcmart.sources.schemas import FACT_SCHEMA, LINEITEM_SCHEMA, MART_SCHEMA, UNIT_SCHEMA, staging_of
from cdcmart.sources.sinks import MartStore
from cdcmart.sources.tables import stream_table
from cdcmart.streaming.mart_stream import start_mart_stream, stream_cells
from cdcmart.streaming.merge_stream import StreamMergeLayout, merge_batch, read_current, start_stream_merge

T0 = datetime(2022, 9, 1)


def _staging_rows(seed: int):
    """Made-up change rows with repeats, ties, NULL keys and times, over-long values."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(60):
        ts = None if rnd.random() < 0.1 else T0 + timedelta(hours=rnd.randrange(0, 48))
        rows.append((rnd.choice([None, 1, 2, 3, 4, 10, 11]), rnd.choice(["cpm", "cpc", None, "y" * 20]),
                     datetime(2022, 7, rnd.choice([1, 2])), ts))
    return rows


def _target(spark):
    return spark.createDataFrame(
        [(1, "cpm", T0, T0 + timedelta(hours=30)), (2, "cpc", T0, None), (5, "cpa", T0, T0)], LINEITEM_SCHEMA)


def _write_parts(spark, rows, schema, folder, parts):
    for i in range(parts):
        chunk = rows[i::parts]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_merge_equals_one_batch_and_survives_restart(spark, tmp_path):
    rows = _staging_rows(11)
    target = _target(spark)
    target_dir = str(tmp_path / "ad_lineitem")
    target.write.parquet(target_dir)
    want = fold(target, spark.createDataFrame(rows, staging_of(LINEITEM_SCHEMA))
                .where("id IS NOT NULL AND updated_at IS NOT NULL AND (revenue_type IS NULL OR "
                       "char_length(revenue_type) <= 16)"), LINEITEM, policy="newest").drop(STAGED_FLAG)

    src = tmp_path / "staging"
    half = len(rows) // 2
    # first run sees half the files, one file per micro-batch
    _write_parts(spark, rows[:half], staging_of(LINEITEM_SCHEMA), str(src / "a"), 3)
    layout = StreamMergeLayout(str(tmp_path / "out"), target_dir)
    stream = stream_table(spark, str(src) + "/*/*", staging_of(LINEITEM_SCHEMA), max_files_per_trigger=1)
    start_stream_merge(spark, stream, LINEITEM, layout).awaitTermination()
    # more rows arrive; the restarted query resumes from its checkpoint
    _write_parts(spark, rows[half:], staging_of(LINEITEM_SCHEMA), str(src / "b"), 2)
    stream = stream_table(spark, str(src) + "/*/*", staging_of(LINEITEM_SCHEMA), max_files_per_trigger=1)
    start_stream_merge(spark, stream, LINEITEM, layout).awaitTermination()
    assert _rows(read_current(spark, LINEITEM, layout)) == _rows(want)


def test_a_batch_applied_twice_changes_nothing(spark):
    rows = spark.createDataFrame(_staging_rows(5), staging_of(LINEITEM_SCHEMA))
    once, _ = merge_batch(rows, _target(spark), LINEITEM)
    twice, _ = merge_batch(rows, once, LINEITEM)
    assert _rows(once) == _rows(twice)


def _facts(seed: int, n: int):
    """Made-up fact rows over two days with repeats, NULLs and unknown ids."""
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        ts = None if rnd.random() < 0.05 else T0 + timedelta(minutes=rnd.randrange(0, 48 * 60))
        out.append(("u", rnd.choice([1, 2, 99, None]), rnd.choice([10, 20, None]),
                    rnd.choice([Decimal("0.5"), Decimal("-0.1"), None]), ts))
    return out


def test_stream_mart_emits_closed_hours_once(spark, tmp_path):
    imp_rows, clk_rows = _facts(1, 300), _facts(2, 60)
    li = spark.createDataFrame([(1, "cpm", T0, T0), (2, "cpc", T0, T0)], LINEITEM_SCHEMA)
    un = spark.createDataFrame([(10, "feed", T0, T0), (20, "banner", T0, T0)], UNIT_SCHEMA)
    imp_dir, clk_dir = tmp_path / "imp", tmp_path / "clk"
    store = MartStore(spark, str(tmp_path / "mart"), MART_SCHEMA, Schedule.hourly(datetime(2022, 9, 1)))
    ck = str(tmp_path / "ck")

    def run():
        cells = stream_cells(stream_table(spark, str(imp_dir) + "/*/*", FACT_SCHEMA),
                             stream_table(spark, str(clk_dir) + "/*/*", FACT_SCHEMA))
        start_mart_stream(cells, li, un, store, ck).awaitTermination()

    imp_sorted = sorted(imp_rows, key=lambda r: (r[4] is None, r[4] or T0))
    clk_sorted = sorted(clk_rows, key=lambda r: (r[4] is None, r[4] or T0))
    _write_parts(spark, imp_sorted[:150], FACT_SCHEMA, str(imp_dir / "a"), 1)
    _write_parts(spark, clk_sorted[:30], FACT_SCHEMA, str(clk_dir / "a"), 1)
    run()
    _write_parts(spark, imp_sorted[150:], FACT_SCHEMA, str(imp_dir / "b"), 1)
    _write_parts(spark, clk_sorted[30:], FACT_SCHEMA, str(clk_dir / "b"), 1)
    run()

    imp = spark.createDataFrame(imp_rows, FACT_SCHEMA)
    clk = spark.createDataFrame(clk_rows, FACT_SCHEMA)
    wm = min(max(r[4] for r in imp_rows if r[4]), max(r[4] for r in clk_rows if r[4])) - timedelta(hours=1)
    want = build_mart(imp, clk, li, un, None).where(
        F.col("data_at") + F.expr("INTERVAL 1 HOUR") <= F.lit(wm.isoformat(sep=" ")).cast("timestamp_ntz"))
    got = store.read()
    assert got.count() == got.select("data_at", "lineitem_id", "unit_id").distinct().count()
    assert _rows(got) == _rows(want)

    hour = want.agg(F.min("data_at")).first()[0]
    span = Interval(hour, hour + timedelta(hours=2))
    run_mart_load(build_mart(imp, clk, li, un, span), span, store, str(tmp_path / "audit"))
    assert _rows(store.read()) == _rows(want)


def test_stream_merge_can_drop_its_own_old_versions(spark, tmp_path):
    rows = _staging_rows(3)
    target = _target(spark)
    target_dir = str(tmp_path / "ad_lineitem")
    target.write.parquet(target_dir)
    src = tmp_path / "staging"
    _write_parts(spark, rows, staging_of(LINEITEM_SCHEMA), str(src / "a"), 3)
    layout = StreamMergeLayout(str(tmp_path / "out"), target_dir)
    stream = stream_table(spark, str(src) + "/*/*", staging_of(LINEITEM_SCHEMA), max_files_per_trigger=1)
    start_stream_merge(spark, stream, LINEITEM, layout, retain=1).awaitTermination()
    assert len(layout.store(spark, LINEITEM).versions()) == 1
    want = fold(target, spark.createDataFrame(rows, staging_of(LINEITEM_SCHEMA))
                .where("id IS NOT NULL AND updated_at IS NOT NULL AND (revenue_type IS NULL OR "
                       "char_length(revenue_type) <= 16)"), LINEITEM, policy="newest").drop(STAGED_FLAG)
    assert _rows(read_current(spark, LINEITEM, layout)) == _rows(want)
    assert spark.read.parquet(target_dir).count() == target.count()


class _PlannedStore(MartStore):
    """A mart store that notes the plan of every write."""

    def overwrite(self, rows):
        self.plans = [*getattr(self, "plans", []), rows._jdf.queryExecution().executedPlan().toString()]
        super().overwrite(rows)


def test_stream_mart_never_sends_its_closed_cells_through_the_driver(spark, tmp_path):
    for name, seed in (("imp", 3), ("clk", 4)):
        _write_parts(spark, _facts(seed, 300), FACT_SCHEMA, str(tmp_path / name), 1)
    li = spark.createDataFrame([(1, "cpm", T0, T0), (2, "cpc", T0, T0)], LINEITEM_SCHEMA)
    un = spark.createDataFrame([(10, "feed", T0, T0), (20, "banner", T0, T0)], UNIT_SCHEMA)
    store = _PlannedStore(spark, str(tmp_path / "mart"), MART_SCHEMA, Schedule.hourly(T0))
    cells = stream_cells(*[stream_table(spark, str(tmp_path / name) + "/*", FACT_SCHEMA) for name in ("imp", "clk")])
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1000")  # less than the cells take
    try:
        query = start_mart_stream(cells, li, un, store, str(tmp_path / "ck"))
        query.awaitTermination()
    finally:
        spark.conf.set(limit, before)
    assert store.read().count() > 100
    assert "Join" in store.plans[-1] and "Broadcast" not in store.plans[-1]
    # the open hours' state lies outside the heap
    assert any(m.startswith("rocksdb") for m in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", None) is None
