"""UTC-day results under other session zones, and NULL weeks in the layout."""

import pytest
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F

from tradeprep import jobs
from tradeprep.operators import build_sql, report_sql
from tradeprep.plans import build

ZONE_CASES = [
    (jobs.normalize_rates, build_sql.RATES_IN_WINDOW),
    (jobs.week_start_mismatch, report_sql.WEEK_START_MISMATCH),
    (jobs.trades_without_rate, report_sql.TRADES_WITHOUT_RATE),
    (jobs.duplicate_quote_days, report_sql.DUPLICATE_QUOTE_DAYS),
    (jobs.quote_quality_report, report_sql.QUOTE_QUALITY_PROBLEMS),
]


@pytest.mark.parametrize("job,sql", ZONE_CASES, ids=[c[0].__name__ for c in ZONE_CASES])
def test_results_do_not_depend_on_the_session_zone(spark, sf01, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_same_rows(job(spark, sf01), duck(sf01), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_partitioned_layout_keeps_rows_without_a_week(spark, sf01):
    final = jobs.keep_active_collections(spark, sf01)
    stored = build.write_partitioned_trades(final, "case_null_weeks", "by_week")
    missing = final.where(F.col("week_start").isNull()).count()
    assert missing > 0
    assert stored.where(F.col("week_start").isNull()).count() == missing
    assert stored.count() == final.count()
