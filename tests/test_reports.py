"""Reports and the stored build against their oracle SQL.

Each job runs on the sf0.01 tables and on the small copy with extra NULLs,
repeated rows and repeated keys.
"""

import os

import pytest
from oracle import assert_same_rows, duck

from tradeprep import jobs
from tradeprep.operators import build_sql, report_sql

CASES = [
    (jobs.preview_quotes, report_sql.QUOTE_PREVIEW),
    (jobs.quote_day_gaps, report_sql.QUOTE_DAY_GAPS),
    (jobs.duplicate_quote_days, report_sql.DUPLICATE_QUOTE_DAYS),
    (jobs.quote_quality_report, report_sql.QUOTE_QUALITY_PROBLEMS),
    (jobs.trades_without_rate, report_sql.TRADES_WITHOUT_RATE),
    (jobs.week_start_mismatch, report_sql.WEEK_START_MISMATCH),
    (jobs.repeated_trade_rows, report_sql.REPEATED_TRADE_ROWS),
    (jobs.trade_quality_report, report_sql.TRADE_QUALITY_CHECKS),
    (jobs.metadata_quality_report, report_sql.METADATA_QUALITY_CHECKS),
    (jobs.outlier_removal_report, report_sql.OUTLIER_REMOVALS),
    (jobs.collection_stage_counts, report_sql.COLLECTION_STAGE_COUNTS),
    (jobs.weekly_collection_activity, report_sql.WEEKLY_COLLECTION_ACTIVITY),
    (jobs.weekly_market_activity, report_sql.WEEKLY_MARKET_ACTIVITY),
    (jobs.attach_collection_metadata, report_sql.FINAL_TRADES_WITH_METADATA),
    (jobs.metadata_coverage, report_sql.METADATA_COVERAGE),
    (jobs.filter_threshold_sweep, report_sql.THRESHOLD_SWEEP),
    (jobs.collection_lifespan, report_sql.COLLECTION_LIFESPAN),
    (jobs.weekly_market_share, report_sql.WEEKLY_MARKET_SHARE),
    (jobs.token_resales, report_sql.TOKEN_RESALES),
    (jobs.load_trade_parts, report_sql.RAW_TRADES),
    (jobs.load_collection_metadata, report_sql.RAW_METADATA),
    (jobs.prepare_trades, build_sql.ACTIVE_COLLECTION_TRADES),
    (jobs.prepare_trades_from_tables, build_sql.ACTIVE_COLLECTION_TRADES),
    (jobs.write_partitioned_trades, build_sql.ACTIVE_COLLECTION_TRADES),
    (jobs.row_count_audit, report_sql.SEVEN_TABLE_COUNTS),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_oracle_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_metadata_join_without_broadcast(spark, folder):
    from tradeprep.operators.reports import attach_collection_metadata
    from tradeprep.sources.inputs import read_metadata

    df = attach_collection_metadata(jobs.keep_active_collections(spark, folder), read_metadata(spark, folder), broadcast_max_rows=0)
    assert_same_rows(df, duck(folder), report_sql.FINAL_TRADES_WITH_METADATA)


def test_sweep_and_removals_without_broadcast(spark, folder):
    from tradeprep.operators.cutoffs import exact_cutoffs
    from tradeprep.operators.reports import outlier_removal_report
    from tradeprep.operators.sizing import materialize
    from tradeprep.operators.sweep import filter_threshold_sweep

    priced = materialize(jobs.convert_to_usd(spark, folder))
    con = duck(folder)
    assert_same_rows(filter_threshold_sweep(priced, broadcast_max_rows=0), con, report_sql.THRESHOLD_SWEEP)
    removed = outlier_removal_report(priced, exact_cutoffs(priced, broadcast_max_rows=0), broadcast_max_rows=0)
    assert_same_rows(removed, con, report_sql.OUTLIER_REMOVALS)
