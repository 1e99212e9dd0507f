"""Oracle SQL (DuckDB dialect) for the four build stages.

Each constant is one query over the raw tables ``nft_trades``,
``nft_collection_meta`` and ``eth_usd_daily_raw``, registered as views of
those names.  They state the results in the plainest SQL, with windows and
sorts that would not scale, and serve as the oracle the Spark jobs are tested
against.  Days are taken in UTC whatever the session zone.
"""

from __future__ import annotations

from tradeprep.config import (
    DEFAULT_END,
    DEFAULT_MAX_PRICE_USD,
    DEFAULT_MIN_ACTIVE_WEEKS,
    DEFAULT_QUANTILE_OFFSET,
    DEFAULT_QUANTILE_RESOLUTION,
    DEFAULT_START,
)
from tradeprep.functions.dates import utc_midnight_epoch

WINDOW_START = utc_midnight_epoch(DEFAULT_START)
WINDOW_END = utc_midnight_epoch(DEFAULT_END)

RATES_CTE = f"""
rates AS (
  SELECT to_timestamp(unix_time) AS "timestamp",
         CAST(DATE '1970-01-01' + CAST(floor(unix_time / 86400.0) AS INTEGER) AS DATE) AS "date",
         CAST(date_trunc('week', CAST(DATE '1970-01-01' + CAST(floor(unix_time / 86400.0) AS INTEGER) AS DATE)) AS DATE) AS week_start,
         CAST(usd_value AS DOUBLE) AS usd_eth_rate
  FROM eth_usd_daily_raw
  WHERE unix_time >= {WINDOW_START} AND unix_time < {WINDOW_END}
)"""

PRICED_CTE = f"""{RATES_CTE},
priced AS (
  SELECT t.*, r.usd_eth_rate,
         t.price_eth * r.usd_eth_rate AS price_usd,
         t.fee_eth * r.usd_eth_rate AS fee_usd
  FROM nft_trades t
  LEFT JOIN rates r ON CAST(timezone('UTC', t."timestamp") AS DATE) = r."date"
)"""

CUTOFFS_CTE = f"""{PRICED_CTE},
valid AS (
  SELECT collection, price_usd FROM priced
  WHERE price_usd IS NOT NULL AND NOT isnan(price_usd)
),
ranked AS (
  SELECT collection, price_usd,
         row_number() OVER (PARTITION BY collection ORDER BY price_usd) AS rn,
         count(*) OVER (PARTITION BY collection) AS n
  FROM valid
),
cutoffs AS (
  SELECT collection, n AS n_priced, price_usd AS local_p999 FROM ranked
  WHERE rn = greatest(1, (n * {DEFAULT_QUANTILE_OFFSET} + {DEFAULT_QUANTILE_RESOLUTION - 1}) // {DEFAULT_QUANTILE_RESOLUTION})
)"""

TRIMMED_CTE = f"""{CUTOFFS_CTE},
trimmed AS (
  SELECT p.* FROM priced p
  LEFT JOIN cutoffs c ON p.collection = c.collection
  WHERE p.price_usd <= {DEFAULT_MAX_PRICE_USD}
    AND (c.local_p999 IS NULL OR p.price_usd <= c.local_p999)
)"""

FINAL_CTE = f"""{TRIMMED_CTE},
weeks AS (
  SELECT collection, count(DISTINCT week_start) AS active_weeks FROM trimmed GROUP BY collection
),
final AS (
  SELECT t.* FROM trimmed t
  WHERE t.collection IN (
    SELECT collection FROM weeks WHERE collection IS NOT NULL AND active_weeks >= {DEFAULT_MIN_ACTIVE_WEEKS})
)"""

RATES_IN_WINDOW = f"WITH {RATES_CTE}\nSELECT * FROM rates"

USD_PRICED_TRADES = f"WITH {PRICED_CTE}\nSELECT * FROM priced"

EXACT_COLLECTION_CUTOFFS = f"WITH {CUTOFFS_CTE}\nSELECT * FROM cutoffs"

TRIMMED_TRADES = f"WITH {TRIMMED_CTE}\nSELECT * FROM trimmed"

ACTIVE_COLLECTION_TRADES = f"WITH {FINAL_CTE}\nSELECT * FROM final"

COLLECTION_ACTIVE_WEEKS = f"""WITH {TRIMMED_CTE}
SELECT collection, count(DISTINCT week_start) AS active_weeks,
       (collection IS NOT NULL AND count(DISTINCT week_start) >= {DEFAULT_MIN_ACTIVE_WEEKS}) AS is_active
FROM trimmed GROUP BY collection"""
