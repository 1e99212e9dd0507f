"""Physical plan shape of the core stages, and the schema reports."""

from oracle import spark_rows

from tradeprep import jobs
from tradeprep.operators.rates import convert_to_usd, normalize_rates
from tradeprep.sources.inputs import read_quotes, read_trades


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quote_window_reaches_the_scan(spark, sf01):
    text = plan(normalize_rates(read_quotes(spark, sf01)))
    assert "PushedFilters: [IsNotNull(unix_time), GreaterThanOrEqual(unix_time," in text
    assert "ReadSchema: struct<unix_time:bigint,usd_value:double>" in text


def test_pricing_broadcasts_the_rates(spark, sf01):
    text = plan(convert_to_usd(read_trades(spark, sf01), normalize_rates(read_quotes(spark, sf01))))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_trimming_applies_the_cap_before_the_join(spark, sf01):
    text = plan(jobs._trimmed(spark, sf01))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "PushedFilters: [IsNotNull(price_eth), IsNotNull(timestamp)]" in text


def test_activity_filter_is_a_broadcast_semi_join(spark, sf01):
    text = plan(jobs._final(spark, sf01))
    assert "LeftSemi" in text and "BroadcastHashJoin" in text


def test_weekly_panel_aggregates_partially(spark, sf01):
    text = plan(jobs.weekly_collection_activity(spark, sf01))
    assert "partial_count" in text and "partial_sum" in text


TRADE_TYPES = [
    ("timestamp", "timestamp"), ("week_start", "date"), ("collection", "string"), ("market", "string"),
    ("token_type", "string"), ("price_eth", "double"), ("fee_eth", "double"), ("token_id", "string"),
    ("tx_hash", "string"), ("log_index", "int"), ("block_number", "bigint"),
]


def test_schema_report_lists_the_four_base_tables(spark, sf01):
    rows = sorted(jobs.schema_report(spark, sf01).collect(), key=lambda r: (r["table_name"], r["position"]))
    by_table = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append((r["column_name"], r["data_type"]))
    assert by_table["nft_trading_base"] == TRADE_TYPES
    assert by_table["usd_eth_raw"] == [("date_utc", "string"), ("unix_time", "bigint"), ("usd_value", "double")]
    assert by_table["usd_eth_base"] == [("timestamp", "timestamp"), ("date", "date"), ("week_start", "date"), ("usd_eth_rate", "double")]
    assert [c for c, _ in by_table["nft_metadata_base"]] == ["collection", "category", "confidence", "is_erc721", "is_erc1155", "royalty_rate"]


def test_input_schema_check_passes_on_the_tables(spark, sf01):
    rows = jobs.check_input_schemas(spark, sf01).collect()
    assert len(rows) == 7
    assert all(r["ok"] for r in rows)
    found = {(r["table_name"], r["column_name"]): r["found_type"] for r in rows}
    assert found[("usd_eth_raw", "unix_time")] == "bigint"
    assert found[("nft_trading_base", "timestamp")] == "timestamp"


def test_approximate_build_equals_exact_below_a_million_rows(spark, sf01):
    # Each collection here has far fewer than 1,000,000 priced rows, so the
    # sketch's rank error n / 1,000,000 is below one rank and its cutoffs are exact.
    assert spark_rows(jobs.prepare_trades_approx(spark, sf01)) == spark_rows(jobs.prepare_trades(spark, sf01))


NO_PYTHON_JOBS = [
    jobs.normalize_rates, jobs.convert_to_usd, jobs.collection_price_cutoffs, jobs.collection_price_cutoffs_approx,
    jobs.collection_price_quantile_grid, jobs.trim_price_outliers, jobs.keep_active_collections,
    jobs.collection_active_weeks, jobs.trades_without_rate, jobs.week_start_mismatch, jobs.outlier_removal_report,
    jobs.collection_stage_counts, jobs.quote_day_gaps, jobs.duplicate_quote_days, jobs.quote_quality_report,
    jobs.trade_quality_report, jobs.metadata_quality_report, jobs.repeated_trade_rows, jobs.metadata_coverage,
    jobs.attach_collection_metadata, jobs.weekly_collection_activity, jobs.weekly_market_activity,
    jobs.filter_threshold_sweep, jobs.collection_lifespan, jobs.weekly_market_share,
]


def test_no_job_evaluates_python_per_row(spark, sf001):
    for job in NO_PYTHON_JOBS:
        text = plan(job(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__
