"""Physical plans: filters reach the scan, only needed columns are read, no Python UDFs."""

from __future__ import annotations

import pytest

from cdcmart.plans import queries as q
from cdcmart.operators.mart import build_mart
from cdcmart.operators.merge import plan_merge
from cdcmart.sources.schemas import LINEITEM
from cdcmart.sources.tables import TableSource


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_pushes_time_bounds_and_prunes_columns(spark, sf_small):
    src = TableSource(spark, sf_small)
    mart = build_mart(src.read("ad_impression"), src.read("ad_click"), src.read("ad_lineitem"),
                      src.read("ad_unit"), q.DAILY.interval(0))
    text = _plan(mart)
    assert "GreaterThanOrEqual(created_at" in text and "LessThan(created_at" in text
    assert "user_id" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_merge_scans_only_the_interval_of_staging(spark, sf_small):
    src = TableSource(spark, sf_small)
    plan = plan_merge(src.read("ad_lineitem"), src.read("ad_lineitem_staging"), LINEITEM, q.DAY_TWO)
    text = _plan(plan.quarantine)
    assert "GreaterThanOrEqual(updated_at" in text and "LessThan(updated_at" in text
    assert "Window" not in _plan(plan.flagged)


@pytest.mark.parametrize("name", ["orphan_fact_ids", "fact_mart_reconcile", "staged_key_counts_daily",
                                  "stale_change_report", "varchar_limit_violations"])
def test_reports_stay_in_the_jvm(spark, sf_small, name):
    text = _plan(getattr(q, name)(spark, sf_small))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_top_change_per_key_combines_before_the_shuffle(spark):
    """A key holding a third of the rows reaches the exchange as one row per map task."""
    from datetime import datetime

    from pyspark.sql import functions as F

    from cdcmart.operators.dedupe import pick_change

    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("id"),
        F.lit("cpm").alias("revenue_type"),
        F.lit(datetime(2022, 7, 1)).cast("timestamp_ntz").alias("created_at"),
        (F.lit(datetime(2022, 9, 1)).cast("timestamp_ntz") + F.make_interval(secs=F.col("id"))).alias("updated_at"),
    ).repartition(8)
    out = pick_change(rows, ["id"], "updated_at", ["revenue_type", "created_at"])
    text = _plan(out)
    assert "partial_min" in text
    assert text.index("partial_min") > text.index("Exchange hashpartitioning(id")  # partial below the exchange
    hot = out.where("id = 1").collect()[0]
    assert hot.updated_at == datetime(2022, 9, 1, 0, 49, 57)


def test_date_partitioned_facts_are_pruned_to_the_span(spark, tmp_path):
    """Fact logs stored in dt=YYYY-MM-DD folders: a span reads only its dates."""
    from datetime import datetime
    from decimal import Decimal

    from pyspark.sql import functions as F

    from cdcmart import Interval
    from cdcmart.sources.schemas import FACT_SCHEMA

    rows = [("u", 1, 10, Decimal("1"), datetime(2022, 9, d, 16)) for d in range(1, 6)]
    facts = spark.createDataFrame(rows, FACT_SCHEMA).withColumn("dt", F.to_date("created_at"))
    for name in ("ad_impression", "ad_click"):
        facts.write.partitionBy("dt").parquet(str(tmp_path / f"{name}.parquet"))
    src = TableSource(spark, str(tmp_path), date_partitions={"ad_impression": "dt", "ad_click": "dt"})
    span = Interval(datetime(2022, 9, 2, 15), datetime(2022, 9, 3, 15))
    df = src.read("ad_impression", span)
    assert df.columns == FACT_SCHEMA.fieldNames()
    text = _plan(df)
    assert "PartitionFilters" in text and "dt" in text.split("PartitionFilters")[1].split("]")[0]
    assert df.where(span.contains("created_at")).count() == 1
    assert df.count() == 2


def test_fact_repeats_counts_copies_and_combines_them_early(spark):
    """A group of exact copies holding a third of the rows; made-up facts."""
    from datetime import datetime
    from decimal import Decimal

    from cdcmart import Interval
    from cdcmart.operators.checks import fact_repeats
    from cdcmart.sources.schemas import FACT_SCHEMA

    hot = ("u1", 1, 10, Decimal("0.5"), datetime(2022, 9, 2, 10, 5))
    rows = [hot] * 30 + [("u%d" % i, 2, 20, None, datetime(2022, 9, 2, 10, i)) for i in range(60)]
    rows += [(None, None, None, None, datetime(2022, 9, 2, 11, 0))] * 2 + [("x", 3, 30, None, None)]
    imp = spark.createDataFrame(rows, FACT_SCHEMA).repartition(4)
    clk = spark.createDataFrame([hot, hot], FACT_SCHEMA)
    out = fact_repeats(imp, clk, Interval(datetime(2022, 9, 1, 15), datetime(2022, 9, 30, 15)))
    got = sorted((r.source, r.data_at.hour, r.row_count, r.distinct_rows, r.repeated_rows) for r in out.collect())
    assert got == [("click", 10, 2, 1, 1), ("impression", 10, 90, 61, 29), ("impression", 11, 2, 1, 1)]
    text = _plan(out)
    assert text.count("partial_count") >= 1
