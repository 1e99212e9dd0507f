"""Oracle SQL (DuckDB dialect) for the reports, over the raw tables.

Like ``build_sql``, these state each report in the plainest SQL, as the
oracle the Spark jobs are tested against.
"""

from __future__ import annotations

from tradeprep.operators.build_sql import (
    CUTOFFS_CTE,
    FINAL_CTE,
    PRICED_CTE,
    RATES_CTE,
    WINDOW_END,
    WINDOW_START,
)

_UTC_DAY_OF_EPOCH = "CAST(DATE '1970-01-01' + CAST(floor(unix_time / 86400.0) AS INTEGER) AS DATE)"
_UTC_DAY_OF_TRADE = "CAST(timezone('UTC', \"timestamp\") AS DATE)"

QUOTE_PREVIEW = """
SELECT date_utc, unix_time, usd_value FROM eth_usd_daily_raw
ORDER BY unix_time ASC, usd_value ASC NULLS FIRST
LIMIT 5"""

QUOTE_DAY_GAPS = f"""
WITH calendar AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(TIMESTAMP '2017-10-19', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) t(d)
),
quoted AS (
  SELECT DISTINCT {_UTC_DAY_OF_EPOCH} AS day FROM eth_usd_daily_raw
  WHERE unix_time >= {WINDOW_START} AND unix_time < {WINDOW_END}
)
SELECT c.day, CAST(date_trunc('week', c.day) AS DATE) AS week_start
FROM calendar c WHERE c.day NOT IN (SELECT day FROM quoted)"""

DUPLICATE_QUOTE_DAYS = f"""
WITH q AS (
  SELECT {_UTC_DAY_OF_EPOCH} AS day, usd_value FROM eth_usd_daily_raw
  WHERE unix_time >= {WINDOW_START} AND unix_time < {WINDOW_END}
),
rep AS (
  SELECT day, count(*) AS n_quotes, count(DISTINCT usd_value) AS n_values
  FROM q GROUP BY day HAVING count(*) >= 2
),
td AS (
  SELECT {_UTC_DAY_OF_TRADE} AS day, count(*) AS n FROM nft_trades GROUP BY 1
)
SELECT r.day, r.n_quotes, r.n_values, coalesce(td.n, 0) AS n_trades,
       coalesce(td.n, 0) * (r.n_quotes - 1) AS extra_rows
FROM rep r LEFT JOIN td ON r.day = td.day"""

QUOTE_QUALITY_PROBLEMS = f"""
WITH q AS (
  SELECT *, {_UTC_DAY_OF_EPOCH} AS day,
         try_strptime(date_utc, '%-m/%-d/%Y') AS text_day
  FROM eth_usd_daily_raw
),
per_day AS (SELECT day, count(*) AS n FROM q GROUP BY day),
tagged AS (
  SELECT q.date_utc, q.unix_time, q.usd_value,
         [CASE WHEN q.usd_value IS NULL THEN 'null_value' END,
          CASE WHEN q.usd_value <= 0 THEN 'not_positive' END,
          CASE WHEN q.unix_time % 86400 <> 0 THEN 'not_midnight' END,
          CASE WHEN p.n > 1 THEN 'repeated_day' END,
          CASE WHEN q.text_day IS NULL OR CAST(q.text_day AS DATE) <> q.day THEN 'date_text_mismatch' END] AS problems
  FROM q JOIN per_day p ON q.day = p.day
)
SELECT date_utc, unix_time, usd_value, problem
FROM tagged, unnest(problems) AS u(problem)
WHERE problem IS NOT NULL"""

TRADES_WITHOUT_RATE = f"""
WITH {PRICED_CTE},
quote_days AS (SELECT DISTINCT {_UTC_DAY_OF_EPOCH} AS day FROM eth_usd_daily_raw),
missing AS (
  SELECT {_UTC_DAY_OF_TRADE} AS utc_day FROM priced WHERE usd_eth_rate IS NULL
)
SELECT m.utc_day,
       CASE WHEN m.utc_day IS NULL THEN 'no_timestamp'
            WHEN m.utc_day < DATE '2017-10-19' OR m.utc_day >= DATE '2025-04-01' THEN 'outside_window'
            WHEN qd.day IS NULL THEN 'no_quote'
            ELSE 'null_quote' END AS reason,
       count(*) AS n_rows
FROM missing m LEFT JOIN quote_days qd ON m.utc_day = qd.day
GROUP BY 1, 2"""

WEEK_START_MISMATCH = f"""
SELECT tx_hash, log_index, "timestamp", week_start,
       CAST(date_trunc('week', {_UTC_DAY_OF_TRADE}) AS DATE) AS utc_week_start
FROM nft_trades
WHERE "timestamp" IS NOT NULL AND week_start IS NOT NULL
  AND week_start <> CAST(date_trunc('week', {_UTC_DAY_OF_TRADE}) AS DATE)"""

REPEATED_TRADE_ROWS = """
SELECT "timestamp", week_start, collection, market, token_type, price_eth, fee_eth,
       token_id, tx_hash, log_index, block_number, count(*) AS copies
FROM nft_trades
GROUP BY ALL
HAVING count(*) >= 2"""

TRADE_QUALITY_CHECKS = f"""
WITH rows AS (
  SELECT "timestamp", week_start, collection, market, token_type, price_eth, fee_eth,
         token_id, tx_hash, log_index, block_number, count(*) AS copies
  FROM nft_trades GROUP BY ALL
),
events AS (
  SELECT tx_hash, log_index, sum(copies) AS n_rows, count(*) AS variants, sum(copies - 1) AS repeats
  FROM rows GROUP BY tx_hash, log_index
),
c AS (
  SELECT
    count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
    count(*) FILTER (WHERE week_start IS NULL) AS null_week_start,
    count(*) FILTER (WHERE week_start IS NOT NULL AND isodow(week_start) <> 1) AS week_start_not_monday,
    count(*) FILTER (WHERE "timestamp" IS NOT NULL AND week_start IS NOT NULL
                     AND week_start <> CAST(date_trunc('week', {_UTC_DAY_OF_TRADE}) AS DATE)) AS week_start_mismatch,
    count(*) FILTER (WHERE collection IS NULL) AS null_collection,
    count(*) FILTER (WHERE price_eth IS NULL) AS null_price,
    count(*) FILTER (WHERE price_eth = 0) AS zero_price,
    count(*) FILTER (WHERE price_eth < 0) AS negative_price,
    count(*) FILTER (WHERE fee_eth IS NULL) AS null_fee,
    count(*) FILTER (WHERE fee_eth > price_eth) AS fee_above_price
  FROM nft_trades
),
g AS (
  SELECT CAST(coalesce(sum(repeats), 0) AS BIGINT) AS repeated_row,
         CAST(coalesce(sum(n_rows) FILTER (WHERE variants > 1), 0) AS BIGINT) AS conflicting_event
  FROM events
)
SELECT name AS "check", CAST(value AS BIGINT) AS n_rows FROM (
  SELECT 'null_timestamp' AS name, null_timestamp AS value FROM c UNION ALL
  SELECT 'null_week_start', null_week_start FROM c UNION ALL
  SELECT 'week_start_not_monday', week_start_not_monday FROM c UNION ALL
  SELECT 'week_start_mismatch', week_start_mismatch FROM c UNION ALL
  SELECT 'null_collection', null_collection FROM c UNION ALL
  SELECT 'null_price', null_price FROM c UNION ALL
  SELECT 'zero_price', zero_price FROM c UNION ALL
  SELECT 'negative_price', negative_price FROM c UNION ALL
  SELECT 'null_fee', null_fee FROM c UNION ALL
  SELECT 'fee_above_price', fee_above_price FROM c UNION ALL
  SELECT 'repeated_row', repeated_row FROM g UNION ALL
  SELECT 'conflicting_event', conflicting_event FROM g
)"""

METADATA_QUALITY_CHECKS = """
WITH mk AS (SELECT lower(collection) AS k, count(*) AS n FROM nft_collection_meta GROUP BY 1),
tv AS (SELECT DISTINCT collection AS v, lower(collection) AS k FROM nft_trades WHERE collection IS NOT NULL)
SELECT name AS "check", CAST(value AS BIGINT) AS n FROM (
  SELECT 'duplicate_collection' AS name, (SELECT count(*) FROM mk WHERE n > 1) AS value UNION ALL
  SELECT 'mixed_case', (SELECT count(*) FROM nft_collection_meta WHERE regexp_matches(collection, '[A-Z]')) UNION ALL
  SELECT 'null_category', (SELECT count(*) FROM nft_collection_meta WHERE category IS NULL) UNION ALL
  SELECT 'both_standards', (SELECT count(*) FROM nft_collection_meta WHERE is_erc721 AND is_erc1155) UNION ALL
  SELECT 'royalty_above_one', (SELECT count(*) FROM nft_collection_meta WHERE royalty_rate > 1) UNION ALL
  SELECT 'traded_without_metadata', (SELECT count(*) FROM tv WHERE k NOT IN (SELECT k FROM mk WHERE k IS NOT NULL)) UNION ALL
  SELECT 'metadata_without_trades', (SELECT count(*) FROM mk WHERE k NOT IN (SELECT k FROM tv))
)"""

OUTLIER_REMOVALS = f"""
WITH {CUTOFFS_CTE}
SELECT p.tx_hash, p.log_index, p.collection, p.price_usd, c.local_p999,
       CASE WHEN p.price_usd IS NULL OR isnan(p.price_usd) THEN 'no_price'
            WHEN p.price_usd > 5000000 AND c.local_p999 IS NOT NULL AND p.price_usd > c.local_p999 THEN 'over_both'
            WHEN p.price_usd > 5000000 THEN 'over_cap'
            ELSE 'over_cutoff' END AS reason
FROM priced p LEFT JOIN cutoffs c ON p.collection = c.collection
WHERE p.price_usd IS NULL OR isnan(p.price_usd) OR p.price_usd > 5000000
   OR (c.local_p999 IS NOT NULL AND p.price_usd > c.local_p999)"""

COLLECTION_STAGE_COUNTS = f"""
WITH {FINAL_CTE},
a AS (SELECT collection, count(*) AS n FROM priced GROUP BY collection),
b AS (SELECT collection, count(*) AS n, count(DISTINCT week_start) AS w FROM trimmed GROUP BY collection),
f AS (SELECT collection, count(*) AS n FROM final GROUP BY collection)
SELECT a.collection, a.n AS n_priced, coalesce(b.n, 0) AS n_trimmed, coalesce(f.n, 0) AS n_final,
       c.local_p999, coalesce(b.w, 0) AS active_weeks
FROM a
LEFT JOIN b ON a.collection IS NOT DISTINCT FROM b.collection
LEFT JOIN f ON a.collection IS NOT DISTINCT FROM f.collection
LEFT JOIN cutoffs c ON a.collection IS NOT DISTINCT FROM c.collection"""

WEEKLY_COLLECTION_ACTIVITY = f"""
WITH {FINAL_CTE}
SELECT collection, week_start, count(*) AS n_trades, sum(price_usd) AS volume_usd, sum(fee_usd) AS fees_usd
FROM final GROUP BY collection, week_start"""

WEEKLY_MARKET_ACTIVITY = f"""
WITH {FINAL_CTE}
SELECT market, week_start, count(*) AS n_trades, sum(price_usd) AS volume_usd,
       count(DISTINCT collection) AS n_collections
FROM final GROUP BY market, week_start"""

FINAL_TRADES_WITH_METADATA = f"""
WITH {FINAL_CTE}
SELECT f.*, m.category, m.confidence, m.is_erc721, m.is_erc1155, m.royalty_rate
FROM final f LEFT JOIN nft_collection_meta m ON lower(f.collection) = lower(m.collection)"""

METADATA_COVERAGE = f"""
WITH {FINAL_CTE},
fc AS (SELECT collection, count(*) AS n FROM final GROUP BY collection),
mk AS (SELECT lower(collection) AS k, count(*) AS n, count(DISTINCT category) AS c FROM nft_collection_meta GROUP BY 1)
SELECT fc.collection, fc.n AS n_final_trades, coalesce(mk.n, 0) AS n_meta_rows, coalesce(mk.c, 0) AS n_categories
FROM fc LEFT JOIN mk ON lower(fc.collection) = mk.k"""

_SWEEP_RANKS = ", ".join(
    f"max(CASE WHEN rn = greatest(1, (n * {k} + 999) // 1000) THEN price_usd END) AS cut_{k}" for k in (990, 995, 999, 1000)
)

THRESHOLD_SWEEP = f"""
WITH {PRICED_CTE},
valid AS (
  SELECT collection, price_usd,
         row_number() OVER (PARTITION BY collection ORDER BY price_usd) AS rn,
         count(*) OVER (PARTITION BY collection) AS n
  FROM priced WHERE price_usd IS NOT NULL AND NOT isnan(price_usd) AND collection IS NOT NULL
),
cuts AS (SELECT collection, {_SWEEP_RANKS} FROM valid GROUP BY collection),
grid AS (
  SELECT k, cap, w FROM (VALUES (990), (995), (999), (1000)) ks(k),
                        (VALUES (1000000.0), (5000000.0), (10000000.0)) cs(cap),
                        (VALUES (4), (8), (12), (26)) ws(w)
),
kc AS (SELECT DISTINCT k, cap FROM grid),
trimmed AS (
  SELECT kc.k, kc.cap, p.collection, p.week_start
  FROM kc, priced p LEFT JOIN cuts c ON p.collection = c.collection
  WHERE p.price_usd <= kc.cap
    AND (CASE kc.k WHEN 990 THEN c.cut_990 WHEN 995 THEN c.cut_995 WHEN 999 THEN c.cut_999 ELSE c.cut_1000 END IS NULL
         OR p.price_usd <= CASE kc.k WHEN 990 THEN c.cut_990 WHEN 995 THEN c.cut_995 WHEN 999 THEN c.cut_999 ELSE c.cut_1000 END)
),
nt AS (SELECT k, cap, count(*) AS n FROM trimmed GROUP BY k, cap),
cw AS (
  SELECT k, cap, collection, count(*) AS n, count(DISTINCT week_start) AS weeks
  FROM trimmed WHERE collection IS NOT NULL GROUP BY k, cap, collection
)
SELECT CAST(g.k AS INTEGER) AS k, CAST(g.cap AS DOUBLE) AS cap, CAST(g.w AS INTEGER) AS min_weeks,
       coalesce(nt.n, 0) AS n_trimmed,
       CAST(coalesce((SELECT sum(n) FROM cw WHERE cw.k = g.k AND cw.cap = g.cap AND cw.weeks >= g.w), 0) AS BIGINT) AS n_final,
       coalesce((SELECT count(*) FROM cw WHERE cw.k = g.k AND cw.cap = g.cap AND cw.weeks >= g.w), 0) AS n_collections
FROM grid g LEFT JOIN nt ON nt.k = g.k AND nt.cap = g.cap"""

FINAL_TRADES = f"WITH {FINAL_CTE}\nSELECT * FROM final"

RAW_TRADES = "SELECT * FROM nft_trades"

RAW_METADATA = "SELECT * FROM nft_collection_meta"

SEVEN_TABLE_COUNTS = f"""
WITH {FINAL_CTE}
SELECT 'nft_trading_base' AS table_name, count(*) AS n FROM nft_trades UNION ALL
SELECT 'nft_metadata_base', count(*) FROM nft_collection_meta UNION ALL
SELECT 'usd_eth_raw', count(*) FROM eth_usd_daily_raw UNION ALL
SELECT 'usd_eth_base', count(*) FROM rates UNION ALL
SELECT 'nft_trading_usd', count(*) FROM priced UNION ALL
SELECT 'nft_trading_usd_prefilter', count(*) FROM trimmed UNION ALL
SELECT 'nft_trading_usd_filtered', count(*) FROM final"""

COLLECTION_LIFESPAN = f"""
WITH {FINAL_CTE}
SELECT collection, min(week_start) AS first_week, max(week_start) AS last_week,
       count(DISTINCT week_start) AS active_weeks,
       CAST((max(week_start) - min(week_start)) // 7 + 1 AS BIGINT) AS span_weeks,
       count(DISTINCT week_start) / CAST((max(week_start) - min(week_start)) // 7 + 1 AS BIGINT) AS active_share,
       count(*) AS n_trades, sum(price_usd) AS volume_usd
FROM final GROUP BY collection"""

WEEKLY_MARKET_SHARE = f"""
WITH {FINAL_CTE},
per AS (SELECT week_start, market, count(*) AS n_trades, sum(price_usd) AS volume_usd FROM final GROUP BY week_start, market)
SELECT week_start, market, n_trades, volume_usd,
       CASE WHEN sum(volume_usd) OVER (PARTITION BY week_start) <> 0
            THEN volume_usd / sum(volume_usd) OVER (PARTITION BY week_start) END AS volume_share
FROM per"""

TOKEN_RESALES = f"""
WITH {RATES_CTE},
daily AS (SELECT "date", avg(usd_eth_rate) AS rate FROM rates GROUP BY "date"),
sales AS (
  SELECT tx_hash, log_index, max("timestamp") AS sold, max(collection) AS collection, max(token_type) AS token_type,
         max(token_id) AS token_id, max(price_eth) AS eth, max(block_number) AS block_number
  FROM nft_trades GROUP BY tx_hash, log_index
),
priced AS (
  SELECT s.*, s.eth * d.rate AS usd FROM sales s LEFT JOIN daily d ON CAST(timezone('UTC', s.sold) AS DATE) = d."date"
  WHERE token_type = 'ERC721' AND collection IS NOT NULL AND token_id IS NOT NULL AND sold IS NOT NULL
)
SELECT collection, token_id, tx_hash, log_index, lag(sold) OVER token AS bought_at, sold AS sold_at,
       lag(eth) OVER token AS bought_eth, eth AS sold_eth, lag(usd) OVER token AS bought_usd, usd AS sold_usd
FROM priced
WINDOW token AS (PARTITION BY collection, token_id ORDER BY sold, block_number, tx_hash, log_index)
QUALIFY row_number() OVER token > 1"""
