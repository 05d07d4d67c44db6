"""Every named query against its reference SQL, on the small tables."""

from __future__ import annotations

import pytest

from cdcmart.plans import queries as q
from cdcmart.plans import reference_sql as sql
from tests.compare import assert_same

PAIRS = {
    "varchar_limit_violations": (q.varchar_limit_violations, sql.VARCHAR_LIMIT_VIOLATIONS),
    "staging_key_violations": (q.staging_key_violations, sql.KEY_VIOLATIONS),
    "latest_change_by_max": (q.latest_change_by_max, sql.LATEST_CHANGES_BY_MAX),
    "latest_change_per_key": (q.latest_change_per_key, sql.LATEST_CHANGE_PER_KEY),
    "earliest_change_per_key": (q.earliest_change_per_key, sql.EARLIEST_CHANGE_PER_KEY),
    "staged_key_counts_daily": (q.staged_key_counts_daily, sql.STAGED_KEY_COUNTS_DAILY),
    "stale_change_report": (q.stale_change_report, sql.STALE_CHANGES),
    "never_consumed_changes": (q.never_consumed_changes, sql.UNCONSUMABLE_CHANGES),
    "orphan_fact_ids": (q.orphan_fact_ids, sql.ORPHAN_FACTS),
    "hourly_fact_rollup": (q.hourly_fact_rollup, sql.HOURLY_FACT_ROLLUP),
    "lineitem_full_upsert": (q.lineitem_full_upsert, sql.LINEITEM_FULL_UPSERT),
    "unit_full_upsert": (q.unit_full_upsert, sql.UNIT_FULL_UPSERT),
    "lineitem_daily_merge": (q.lineitem_daily_merge, sql.LINEITEM_DAY_TWO_MERGED),
    "lineitem_hourly_merge": (q.lineitem_hourly_merge, sql.LINEITEM_HOUR_MERGED),
    "lineitem_bootstrap_merge": (q.lineitem_bootstrap_merge, sql.LINEITEM_BOOTSTRAP_MERGED),
    "unit_daily_merge": (q.unit_daily_merge, sql.UNIT_DAY_TWO_MERGED),
    "unit_hourly_merge": (q.unit_hourly_merge, sql.UNIT_HOUR_MERGED),
    "unit_bootstrap_merge": (q.unit_bootstrap_merge, sql.UNIT_BOOTSTRAP_MERGED),
    "lineitem_hourly_bootstrap_merge": (q.lineitem_hourly_bootstrap_merge, sql.LINEITEM_HOURLY_BOOTSTRAP_MERGED),
    "unit_hourly_bootstrap_merge": (q.unit_hourly_bootstrap_merge, sql.UNIT_HOURLY_BOOTSTRAP_MERGED),
    "lineitem_merge_as_coded": (q.lineitem_merge_as_coded, sql.LINEITEM_DAY_TWO_EARLIEST_MERGED),
    "lineitem_merge_guard_stale": (q.lineitem_merge_guard_stale, sql.LINEITEM_DAY_TWO_GUARDED_MERGED),
    "ad_mart_daily_load": (q.ad_mart_daily_load, sql.MART_FIRST_DAY),
    "ad_mart_audit": (q.ad_mart_audit, sql.MART_FIRST_DAY_AUDIT),
    "ad_mart_backfill": (q.ad_mart_backfill, sql.MART_MONTH),
    "ad_mart_backfill_audit": (q.ad_mart_backfill_audit, sql.MART_MONTH_AUDIT),
    "ad_mart_rerun_interval": (q.ad_mart_rerun_interval, sql.MART_MONTH),
    "ad_mart_closed_intervals": (q.ad_mart_closed_intervals, sql.MART_CLOSED_BY_SEP_20),
    "ad_mart_stream": (q.ad_mart_stream, sql.MART_STREAM_CLOSED_HOURS),
    "fact_mart_reconcile": (q.fact_mart_reconcile, sql.FACT_MART_RECONCILE),
    "daily_dims_then_mart": (q.daily_dims_then_mart, sql.MART_DAY_TWO_ON_MERGED_DIMS),
    "ad_mart_reload_after_merges": (q.ad_mart_reload_after_merges, sql.MART_FIRST_DAY_ON_BACKFILLED_DIMS),
    "lineitem_merge_audit": (q.lineitem_merge_audit, sql.LINEITEM_DAY_TWO_AUDIT),
    "lineitem_bootstrap_audit": (q.lineitem_bootstrap_audit, sql.LINEITEM_BOOTSTRAP_AUDIT),
    "unit_merge_audit": (q.unit_merge_audit, sql.UNIT_DAY_TWO_AUDIT),
    "unit_bootstrap_audit": (q.unit_bootstrap_audit, sql.UNIT_BOOTSTRAP_AUDIT),
    "lineitem_merge_residual": (q.lineitem_merge_residual, sql.LINEITEM_DAY_TWO_RESIDUAL),
    "unit_merge_residual": (q.unit_merge_residual, sql.UNIT_DAY_TWO_RESIDUAL),
    "unit_bootstrap_residual": (q.unit_bootstrap_residual, sql.UNIT_BOOTSTRAP_RESIDUAL),
    "lineitem_merge_quarantine": (q.lineitem_merge_quarantine, sql.LINEITEM_DAY_TWO_QUARANTINE),
    "spec_folder_merge": (q.spec_folder_merge, sql.SPEC_FOLDER_AUDITS),
    "lineitem_merge_backfill": (q.lineitem_merge_backfill, sql.LINEITEM_MONTH_BACKFILLED),
    "unit_merge_backfill": (q.unit_merge_backfill, sql.UNIT_MONTH_BACKFILLED),
    "lineitem_merge_backfill_audit": (q.lineitem_merge_backfill_audit, sql.LINEITEM_MONTH_BACKFILL_AUDIT),
    "unit_merge_backfill_as_coded": (q.unit_merge_backfill_as_coded, sql.UNIT_HOURLY_BACKFILL_AS_CODED),
    "lineitem_stream_merge": (q.lineitem_stream_merge, sql.LINEITEM_STREAM_MERGED),
    "unit_stream_merge": (q.unit_stream_merge, sql.UNIT_STREAM_MERGED),
    "lineitem_merge_rerun": (q.lineitem_merge_rerun, sql.LINEITEM_DAY_TWO_MERGED),
    "unit_merge_backfill_audit": (q.unit_merge_backfill_audit, sql.UNIT_MONTH_BACKFILL_AUDIT),
    "mart_restatement_report": (q.mart_restatement_report, sql.MART_RESTATEMENT),
    "unit_merge_guard_stale": (q.unit_merge_guard_stale, sql.UNIT_DAY_TWO_GUARDED_MERGED),
    "ad_mart_rerun_hour": (q.ad_mart_rerun_hour, sql.MART_MONTH),
    "fact_repeat_report": (q.fact_repeat_report, sql.FACT_REPEATS),
    "ad_mart_stream_restated": (q.ad_mart_stream_restated, sql.MART_RESTATED_FOR_LATE_FACTS),
    "spec_folder_catch_up": (q.spec_folder_catch_up, sql.SPEC_FOLDER_CATCH_UP),
    "ad_mart_month_replay": (q.ad_mart_month_replay, sql.MART_MONTH_REPLAYED),
    "ad_mart_on_schedule": (q.ad_mart_on_schedule, sql.MART_LOADED_ON_SCHEDULE),
    "ad_performance_report": (q.ad_performance_report, sql.MONTH_PERFORMANCE),
    "dimension_history": (q.dimension_history, sql.DIMENSION_HISTORIES),
    "stored_mart_reconcile": (q.stored_mart_reconcile, sql.STORED_MART_RECONCILED),
    "viewer_frequency_report": (q.viewer_frequency_report, sql.VIEWER_FREQUENCIES),
    "viewer_reach_growth": (q.viewer_reach_growth, sql.VIEWER_REACH),
    "log_copy_reconcile": (q.log_copy_reconcile, sql.LOG_COPIES_COMPARED),
    "dimension_source_reconcile": (q.dimension_source_reconcile, sql.UNLIKE_SOURCE),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, sf_small, name):
    fn, text = PAIRS[name]
    assert_same(fn(spark, sf_small), text, sf_small)
