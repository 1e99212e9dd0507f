"""Oracle SQL (DuckDB dialect) for the final state of the trade streams."""

from tradeprep.operators.build_sql import USD_PRICED_TRADES

# After all parts are processed the appended rows equal the batch pricing.
STREAMED_USD_PRICED_TRADES = USD_PRICED_TRADES

COLLECTION_ACTIVITY = """
SELECT collection, count(*) AS n_trades, count(DISTINCT week_start) AS active_weeks, max("timestamp") AS last_trade
FROM nft_trades GROUP BY collection"""
