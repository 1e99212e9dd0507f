"""The command-line runner builds the seven tables from a CSV quote export."""

import os
import tempfile

from oracle import duck

from tradeprep.__main__ import main
from tradeprep.operators import report_sql


def test_runner_builds_and_reports_counts(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tradeprep-cli-")
    quotes = os.path.join(folder, "quotes")
    spark.read.parquet(os.path.join(sf001, "eth_usd_daily_raw.parquet")).coalesce(1).write.option("header", "true").csv(quotes)
    argv = [
        "--trades", os.path.join(sf001, "nft_trades.parquet"),
        "--metadata", os.path.join(sf001, "nft_collection_meta.parquet"),
        "--quotes", quotes,
        "--database", "case_cli",
    ]
    counts = dict(main(argv))
    want = dict(duck(sf001).sql(report_sql.SEVEN_TABLE_COUNTS).fetchall())
    assert counts == want
    assert dict(main(argv + ["--resume"])) == want
