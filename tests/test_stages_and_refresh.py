"""Input paths of every form, single stages, refreshed builds, merged trades and profiles."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest
from oracle import spark_rows
from pyspark.sql import functions as F

from tradeprep import jobs
from tradeprep.__main__ import main
from tradeprep.operators.cutoffs import exact_cutoffs
from tradeprep.operators.filters import trim_price_outliers
from tradeprep.operators.profile import column_profile
from tradeprep.operators.redelivery import merge_redelivered_trades
from tradeprep.plans import build
from tradeprep.sources.inputs import read_quotes, read_trades
from tradeprep.sources.tables import read_stamp, read_table


def final(spark, database):
    return spark_rows(read_table(spark, database, build.FILTERED))


def stamps(spark, database):
    return {name: read_stamp(spark, database, name) for name in build.BUILD_ORDER}


def test_a_file_a_tree_and_a_wildcard_build_and_resume_alike(spark, sf001, tmp_path):
    trades, folder = read_trades(spark, sf001), jobs.folder_sources(sf001)
    root = str(tmp_path / "trades")
    trades.where("log_index % 2 = 0").repartition(2).write.parquet(f"{root}/even/deep")
    trades.where("log_index % 2 <> 0").write.parquet(f"{root}/odd/deep")
    with open(f"{root}/notes.txt", "w") as notes:
        notes.write("not a part")
    build.prepare_trades(spark, folder, "case_path_file")
    want = final(spark, "case_path_file")
    for name, path in (("tree", root), ("wildcard", f"{root}/*/deep/part-*.parquet"), ("folders", f"{root}/*")):
        sources = build.BuildSources(path, folder.metadata, folder.quotes, "parquet")
        build.prepare_trades(spark, sources, f"case_path_{name}")
        assert final(spark, f"case_path_{name}") == want
        before = stamps(spark, f"case_path_{name}")
        build.prepare_trades(spark, sources, f"case_path_{name}", resume=True)
        assert stamps(spark, f"case_path_{name}") == before
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        build.prepare_trades(spark, build.BuildSources(f"{root}/none-*", folder.metadata, folder.quotes, "parquet"), "case_path_none")


def test_single_stages_replace_only_their_table(spark, sf001):
    build.prepare_trades(spark, jobs.folder_sources(sf001), "case_stage")
    before = stamps(spark, "case_stage")
    for wrong in (["stage", "nft_trading_base", "--database", "case_stage"], ["stage", build.FILTERED, "--database", "case_stage", "--start", "2020-01-01"]):
        with pytest.raises(SystemExit):
            main(wrong)
    with pytest.raises(ValueError, match="missing tables"):
        build.run_stage(spark, "case_stage_empty", build.TRADING_USD)
    with pytest.raises(ValueError, match="unknown stage"):
        build.run_stage(spark, "case_stage", build.METADATA_BASE)
    assert stamps(spark, "case_stage") == before
    main(["stage", build.PREFILTER, "--database", "case_stage", "--quantile-offset", "900", "--max-price-usd", "1000"])
    assert {n for n, s in stamps(spark, "case_stage").items() if s != before[n]} == {build.PREFILTER}
    priced = read_table(spark, "case_stage", build.TRADING_USD)
    want = trim_price_outliers(priced, exact_cutoffs(priced, 1000, 900), 1000.0)
    assert spark_rows(read_table(spark, "case_stage", build.PREFILTER)) == spark_rows(want)
    main(["stage", build.RATES, "--database", "case_stage", "--end", "2020-01-01"])
    assert read_table(spark, "case_stage", build.RATES).agg(F.max("date")).first()[0] == date(2019, 12, 31)
    main(["stage", build.TRADING_USD, "--database", "case_stage"])
    assert dict(main(["stage", build.FILTERED, "--database", "case_stage", "--min-active-weeks", "1000"]))[build.FILTERED] == 0


def test_refresh_lists_how_the_final_trades_changed(spark, sf001, tmp_path, monkeypatch):
    trades, folder = read_trades(spark, sf001), jobs.folder_sources(sf001)
    root, quotes = str(tmp_path / "trades"), str(tmp_path / "quotes.parquet")
    late = F.coalesce(F.col("timestamp") >= "2022-06-01", F.lit(False))
    trades.where(~late).write.parquet(f"{root}/a")
    read_quotes(spark, sf001).where("unix_time < 1650000000").coalesce(1).write.parquet(quotes)
    sources = build.BuildSources(root, folder.metadata, quotes, "parquet")
    first = build.refresh_trades(spark, sources, "case_refresh")
    old = final(spark, "case_refresh")
    assert spark_rows(first) == Counter((*row, n) for row, n in old.items())
    assert build.refresh_trades(spark, sources, "case_refresh").count() == 0

    trades.where(late).write.parquet(f"{root}/b")
    read_quotes(spark, sf001).coalesce(1).write.mode("overwrite").parquet(quotes)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(build, "stage_keep_active", stop)
        build.refresh_trades(spark, sources, "case_refresh")
    changes = spark_rows(build.refresh_trades(spark, sources, "case_refresh"))
    build.prepare_trades(spark, folder, "case_refresh_whole")
    new = final(spark, "case_refresh_whole")
    assert final(spark, "case_refresh") == new
    assert changes == Counter((*row, new[row] - old[row]) for row in new | old if new[row] != old[row])
    assert any(row[-1] < 0 for row in changes) or not old - new
    assert build.refresh_trades(spark, sources, "case_refresh").count() == 0


def test_merged_trades_hold_the_greatest_values(spark):
    # Made-up deliveries of three sales; the second lost its fee, the third its market.
    rows = [
        ("a", 1, "x", 1.0, 0.5), ("a", 1, "x", 1.0, None), ("a", 1, "x", 1.0, 0.5), ("a", 2, "b", math.nan, 2.0),
        ("a", 2, "B ", 9.0, None), ("b", 1, None, None, None), ("b", 1, None, None, None), ("b", 2, "é", -1.0, 0.0), ("b", 2, "z", -2.0, 0.0),
    ]
    trades = spark.createDataFrame([(m, t, i, p, f) for t, i, m, p, f in rows], "market string, tx_hash string, log_index int, price_eth double, fee_eth double")
    merged = merge_redelivered_trades(trades)
    assert merged.columns == [*trades.columns, "copies", "versions"]
    want = Counter({("x", "a", 1, 1.0, 0.5, 3, 2): 1, ("b", "a", 2, "NaN", 2.0, 2, 2): 1, (None, "b", 1, None, None, 2, 1): 1, ("é", "b", 2, -1.0, 0.0, 2, 2): 1})
    assert spark_rows(merged) == want
    again = merge_redelivered_trades(merged.drop("copies", "versions"))
    assert spark_rows(again.drop("copies", "versions")) == spark_rows(merged.drop("copies", "versions"))


def test_column_profile_equals_a_plain_one(spark):
    moment = datetime(2024, 5, 6, 7, 8, 9, 250000, tzinfo=timezone.utc)
    rows = [("é a", 0.0, 5, moment, date(1969, 12, 31), True), ("É a", -0.0, 5, moment, None, False), (None, math.nan, 5, None, None, None), ("é a", math.nan, 5, moment, date(1970, 1, 3), True)]
    table = spark.createDataFrame(rows, "name string, price double, always bigint, at timestamp, day date, flag boolean")
    got = {r["column_name"]: tuple(r)[1:] for r in column_profile(table).collect()}
    second = moment.timestamp()
    nan = got.pop("price")
    assert nan[:4] == (4, 0, 2, 0.0) and math.isnan(nan[4]) and math.isnan(nan[5])
    assert got == {
        "name": (4, 1, 2, 3.0, 3.0, 9.0), "always": (4, 0, 1, 5.0, 5.0, 20.0), "at": (4, 1, 1, second, second, 3 * second),
        "day": (4, 2, 2, -1.0, 2.0, 1.0), "flag": (4, 1, 2, 0.0, 1.0, 2.0),
    }
    empty = column_profile(table.limit(0)).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, 0, None, None, None)} and len(empty) == 6


def test_profile_job_counts_every_table(spark, sf001):
    rows = jobs.build_column_profile(spark, sf001).collect()
    counts = {r["table_name"]: r["n"] for r in build.build_row_counts(spark, "tradeprep_profile").collect()}
    tables = defaultdict(set)
    for r in rows:
        tables[r["table_name"]].add(r["column_name"])
        assert r["n_rows"] == counts[r["table_name"]]
    assert tables == {name: set(read_table(spark, "tradeprep_profile", name).columns) for name in counts}
