"""The four build stages against their oracle SQL on the sf0.01 tables."""

import pytest
from oracle import assert_same_rows, duck

from tradeprep import jobs
from tradeprep.operators import build_sql

CASES = [
    (jobs.normalize_rates, build_sql.RATES_IN_WINDOW),
    (jobs.convert_to_usd, build_sql.USD_PRICED_TRADES),
    (jobs.collection_price_cutoffs, build_sql.EXACT_COLLECTION_CUTOFFS),
    (jobs.trim_price_outliers, build_sql.TRIMMED_TRADES),
    (jobs.collection_active_weeks, build_sql.COLLECTION_ACTIVE_WEEKS),
    (jobs.keep_active_collections, build_sql.ACTIVE_COLLECTION_TRADES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stage_matches_oracle_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_session_zone_does_not_change_days(spark, sf01, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same_rows(jobs.convert_to_usd(spark, sf01), duck(sf01), build_sql.USD_PRICED_TRADES)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rates_come_out_in_time_order(spark, sf01):
    times = [r[0] for r in jobs.normalize_rates(spark, sf01).select("timestamp").collect()]
    assert times == sorted(times)
