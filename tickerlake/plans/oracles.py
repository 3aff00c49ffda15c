"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant is named for what it computes; the tests run it over the same
Parquet tables (registered as views under their table names) and compare the
rows with the Spark job's output.  The SQL is deliberately naive (one window
per average, no pruning): it states the definition, not a plan.
"""

from __future__ import annotations

from tickerlake.plans.oracles_prices import PRICE_ORACLES

# Latest fetch per (symbol, session), NaN close as null.
_MERGED = """
merged AS (
  SELECT symbol, time, open, high, low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume, fetched_at
  FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY fetched_at DESC) = 1
)"""

# Stock universe: HOSE stocks (case-insensitive, untrimmed) with three-letter codes.
_UNIVERSE = """
universe AS (
  SELECT symbol FROM listing
  WHERE upper(exchange) = 'HOSE' AND lower(type) = 'stock' AND regexp_full_match(symbol, '\\p{L}{3}')
)"""


# Prices compared as the decimals they print as (shortest round-trip text), not as binary fractions.
_DEC = "CAST(CAST(close AS VARCHAR) AS DECIMAL(38,18))"


def _ma(n: int) -> str:
    return (f"CASE WHEN count(close) OVER w{n} = {n} THEN avg(close) OVER w{n} END AS ma{n}, "
            f"coalesce(count(close) OVER w{n} = {n} AND {_DEC} * {n} > "
            f"sum({_DEC}) OVER w{n}, false) AS above{n}")


_WINDOWS = ", ".join(f"w{n} AS (PARTITION BY symbol ORDER BY time ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
                     for n in (10, 20, 50, 200))

_FLAGGED = f"""
flagged AS (
  SELECT symbol, time, close, {", ".join(_ma(n) for n in (10, 20, 50, 200))}
  FROM panel
  WINDOW {_WINDOWS}
)"""

_COUNTS = """
counts AS (
  SELECT time, count(*) AS total_stocks,
         count(ma10) AS valid_ma10, count(ma20) AS valid_ma20, count(ma50) AS valid_ma50, count(ma200) AS valid_ma200,
         count(*) FILTER (WHERE above10) AS gt_ma10, count(*) FILTER (WHERE above20) AS gt_ma20,
         count(*) FILTER (WHERE above50) AS gt_ma50, count(*) FILTER (WHERE above200) AS gt_ma200
  FROM flagged GROUP BY time
)"""


def _pct(n: int) -> str:
    return f"CASE WHEN valid_ma{n} = 0 THEN 0.0 ELSE 100.0 * gt_ma{n} / valid_ma{n} END AS pct_ma{n}"


_BREADTH = f"""
breadth AS (
  SELECT *, {", ".join(_pct(n) for n in (10, 20, 50, 200))} FROM counts
)"""

_INDEX = """
idx AS (SELECT DISTINCT time, close AS index_close FROM index_bars WHERE index_code = 'XALLIDX')"""

UNIVERSE_SYMBOLS = f"WITH {_UNIVERSE.strip()} SELECT symbol FROM universe"

LATEST_BAR_PER_SESSION = f"WITH {_MERGED.strip()} SELECT symbol, time, open, high, low, close, volume, fetched_at FROM merged"

MOVING_AVERAGES = f"""WITH {_MERGED.strip()}, panel AS (SELECT * FROM merged), {_FLAGGED.strip()}
SELECT symbol, time, close, ma10, ma20, ma50, ma200 FROM flagged"""

ABOVE_AVERAGE_FLAGS = f"""WITH {_MERGED.strip()}, panel AS (SELECT * FROM merged), {_FLAGGED.strip()}
SELECT symbol, time, above10, above20, above50, above200 FROM flagged"""

_UNIVERSE_PANEL = f"""{_MERGED.strip()}, {_UNIVERSE.strip()},
panel AS (SELECT * FROM merged WHERE symbol IN (SELECT symbol FROM universe)), {_FLAGGED.strip()}, {_COUNTS.strip()}"""

BREADTH_COUNTS = f"WITH {_UNIVERSE_PANEL} SELECT * FROM counts"

MARKET_BREADTH = f"WITH {_UNIVERSE_PANEL}, {_BREADTH.strip()} SELECT * FROM breadth"

SECTOR_BREADTH = f"""WITH {_MERGED.strip()}, {_UNIVERSE.strip()},
panel AS (SELECT * FROM merged WHERE symbol IN (SELECT symbol FROM universe)), {_FLAGGED.strip()},
coded AS (SELECT f.*, l.icb_code FROM flagged f LEFT JOIN (SELECT DISTINCT symbol, icb_code FROM listing) l USING (symbol)),
counts AS (
  SELECT time, icb_code, count(*) AS total_stocks,
         count(ma10) AS valid_ma10, count(ma20) AS valid_ma20, count(ma50) AS valid_ma50, count(ma200) AS valid_ma200,
         count(*) FILTER (WHERE above10) AS gt_ma10, count(*) FILTER (WHERE above20) AS gt_ma20,
         count(*) FILTER (WHERE above50) AS gt_ma50, count(*) FILTER (WHERE above200) AS gt_ma200
  FROM coded GROUP BY time, icb_code), {_BREADTH.strip()}
SELECT * FROM breadth"""

YEAR_HIGHS_LOWS = f"""WITH {_MERGED.strip()}, {_UNIVERSE.strip()},
panel AS (SELECT * FROM merged WHERE symbol IN (SELECT symbol FROM universe)),
ranged AS (
  SELECT time, close, count(close) OVER y = 252 AS full_year, max(close) OVER y AS hi, min(close) OVER y AS lo
  FROM panel
  WINDOW y AS (PARTITION BY symbol ORDER BY time ROWS BETWEEN 251 PRECEDING AND CURRENT ROW))
SELECT time, count(*) AS total_stocks, count(*) FILTER (WHERE full_year) AS valid_stocks,
       count(*) FILTER (WHERE full_year AND close = hi) AS new_highs,
       count(*) FILTER (WHERE full_year AND close = lo) AS new_lows,
       count(*) FILTER (WHERE full_year AND close = hi) - count(*) FILTER (WHERE full_year AND close = lo) AS net_highs
FROM ranged GROUP BY time"""

TEN_BAR_BREADTH_THRUST = f"""WITH {_UNIVERSE_PANEL}, {_BREADTH.strip()},
series AS (SELECT time, pct_ma10 AS pct FROM breadth WHERE valid_ma10 > 0),
marked AS (
  SELECT time, pct, lag(pct) OVER (ORDER BY time) AS prev_pct,
         min(pct) OVER p AS low_pct, arg_min(time, (pct, time)) OVER p AS low_time
  FROM series WINDOW p AS (ORDER BY time ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT time, pct AS pct_ma10, prev_pct, low_pct, low_time FROM marked
WHERE pct > 61.5 AND prev_pct <= 61.5 AND low_pct < 40"""

INDEX_CLOSE = f"WITH {_INDEX.strip()} SELECT time, index_close FROM idx"

_BREADTH_COLUMNS = ("total_stocks, valid_ma10, valid_ma20, valid_ma50, valid_ma200, gt_ma10, gt_ma20, gt_ma50, "
                    "gt_ma200, pct_ma10, pct_ma20, pct_ma50, pct_ma200")

BREADTH_WITH_INDEX = f"""WITH {_UNIVERSE_PANEL}, {_BREADTH.strip()}, {_INDEX.strip()}
SELECT b.time, i.index_close, {_BREADTH_COLUMNS} FROM breadth b JOIN idx i ON b.time = i.time"""

BREADTH_REPORT = f"""WITH {_UNIVERSE_PANEL}, {_BREADTH.strip()}, {_INDEX.strip()}
SELECT b.time, i.index_close, pct_ma10, pct_ma20, pct_ma50, pct_ma200
FROM breadth b JOIN idx i ON b.time = i.time WHERE b.time >= DATE '2021-06-25' ORDER BY b.time"""

COLLECT_PANEL = f"""WITH {_MERGED.strip()}, {_UNIVERSE.strip()}
SELECT symbol, time, open, high, low, close, volume FROM merged
WHERE symbol IN (SELECT symbol FROM universe) AND time BETWEEN DATE '2020-06-25' AND DATE '2025-12-31'"""

INCREMENTAL_START = """
SELECT coalesce(max(time) - INTERVAL 7 DAY, DATE '2020-06-25')::DATE AS start_date
FROM bars WHERE fetched_at < TIMESTAMPTZ '2025-07-02 00:00:00+00'"""

ADVANCE_DECLINE = f"""WITH {_MERGED.strip()},
d AS (SELECT time, close, lag(close) OVER (PARTITION BY symbol ORDER BY time) AS pc FROM merged),
s AS (SELECT time, count(*) FILTER (WHERE close > pc) AS advancing, count(*) FILTER (WHERE close < pc) AS declining,
             count(*) FILTER (WHERE close = pc) AS unchanged FROM d GROUP BY time)
SELECT time, advancing, declining, unchanged,
       CAST(sum(advancing - declining) OVER (ORDER BY time) AS BIGINT) AS ad_line FROM s"""

DAILY_RETURNS = f"""WITH {_MERGED.strip()},
d AS (SELECT symbol, time, close, lag(close) OVER (PARTITION BY symbol ORDER BY time) AS pc FROM merged)
SELECT symbol, time, close, close - pc AS diff, CASE WHEN pc = 0 THEN NULL ELSE close / pc - 1 END AS pct FROM d"""

CHANGE_BUCKETS = f"""WITH {_MERGED.strip()},
d AS (SELECT time, 100 * (close / lag(close) OVER (PARTITION BY symbol ORDER BY time) - 1) AS pct FROM merged),
b AS (SELECT time, CASE WHEN pct > -10 AND pct <= -2 THEN '(-10,-2]' WHEN pct > -2 AND pct <= 0 THEN '(-2,0]'
                        WHEN pct > 0 AND pct <= 2 THEN '(0,2]' WHEN pct > 2 AND pct <= 10 THEN '(2,10]' END AS bucket
      FROM d WHERE pct IS NOT NULL AND NOT isnan(pct) AND isfinite(pct))
SELECT time, bucket, count(*) AS stocks FROM b WHERE bucket IS NOT NULL GROUP BY time, bucket"""

DRAWDOWN = f"""WITH {_MERGED.strip()},
p AS (SELECT symbol, time, close, max(close) OVER (PARTITION BY symbol ORDER BY time
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
      FROM merged WHERE close IS NOT NULL),
d AS (SELECT symbol, time, CASE WHEN close = peak THEN 0 ELSE (close - peak) / peak END AS drawdown FROM p)
SELECT symbol, time, drawdown, min(drawdown) OVER (PARTITION BY symbol ORDER BY time
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_drawdown
FROM d"""

SESSION_STATS = """
WITH t AS (SELECT id, symbol, time, price, volume FROM ticks
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1),
s AS (SELECT symbol, CAST(timezone('UTC', time) + INTERVAL 7 HOUR AS DATE) AS session_date,
             arg_min(price, (time, id)) AS open, max(price) AS high, min(price) AS low,
             arg_max(price, (time, id)) AS last, sum(price * volume) / sum(volume) AS vwap,
             CAST(sum(volume) AS BIGINT) AS volume, sum(price * volume * 1000) AS value, count(*) AS trades
      FROM t GROUP BY ALL)
SELECT symbol, session_date, open, high, low, last,
       last - lag(last) OVER (PARTITION BY symbol ORDER BY session_date) AS change, vwap, volume, value, trades
FROM s"""

NET_FLOW_BY_SYMBOL = """
WITH f AS (SELECT DISTINCT * FROM flows)
SELECT 'symbol' AS level, symbol AS group_key, trading_date, investor,
       CAST(sum(coalesce(buy_vol, 0)) AS BIGINT) AS buy_vol, CAST(sum(coalesce(sell_vol, 0)) AS BIGINT) AS sell_vol,
       CAST(sum(coalesce(buy_vol, 0)) - sum(coalesce(sell_vol, 0)) AS BIGINT) AS net_vol,
       sum(coalesce(buy_val, 0)) AS buy_val, sum(coalesce(sell_val, 0)) AS sell_val,
       sum(coalesce(buy_val, 0)) - sum(coalesce(sell_val, 0)) AS net_val
FROM f GROUP BY ALL"""

EXCHANGE_SESSIONS = f"""WITH {_MERGED.strip()},
d AS (SELECT m.*, upper(trim(l.exchange)) AS exchange,
             100 * (close / lag(close) OVER (PARTITION BY m.symbol ORDER BY time) - 1) AS pct
      FROM merged m JOIN listing l ON m.symbol = l.symbol)
SELECT exchange, time, sum(close * volume * 1000) FILTER (WHERE close IS NOT NULL) AS value,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS symbols, avg(pct) AS mean_pct_change
FROM d WHERE exchange IS NOT NULL GROUP BY exchange, time"""

SITEMAP_DECLARATIONS = """
WITH lines AS (SELECT source, unnest(string_split(replace(body, chr(13), ''), chr(10))) AS line
               FROM feed_docs WHERE kind = 'robots')
SELECT DISTINCT source, trim(substr(ltrim(line, ' ' || chr(9)), 9)) AS url FROM lines
WHERE lower(ltrim(line, ' ' || chr(9))) LIKE 'sitemap:%' AND trim(substr(ltrim(line, ' ' || chr(9)), 9)) <> ''"""

FUND_NAV_POINTS = """
WITH p AS (SELECT short_name, fund_type, management_fee, unnest(nav_history) AS h,
                  generate_subscripts(nav_history, 1) AS pos FROM funds)
SELECT short_name, h.date AS date, arg_max(h.nav, pos) AS nav, any_value(fund_type) AS fund_type,
       any_value(management_fee) AS management_fee
FROM p WHERE h.nav IS NOT NULL AND NOT isnan(h.nav) GROUP BY short_name, h.date"""

# Each trade id once: its earliest-received delivery.
_TRADES = """
t AS (SELECT id, symbol, time, price, volume, side, match_type FROM ticks
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1)"""

VOLUME_AT_PRICE = f"""WITH {_TRADES.strip()},
v AS (SELECT symbol, CAST(timezone('UTC', time) + INTERVAL 7 HOUR AS DATE) AS session_date, price,
             CAST(coalesce(sum(volume) FILTER (WHERE side = 'B'), 0) AS BIGINT) AS buy_volume,
             CAST(coalesce(sum(volume) FILTER (WHERE side = 'S'), 0) AS BIGINT) AS sell_volume,
             CAST(coalesce(sum(volume) FILTER (WHERE side IS NULL OR side NOT IN ('B', 'S')), 0) AS BIGINT)
               AS unknown_volume,
             CAST(sum(volume) AS BIGINT) AS total_volume
      FROM t GROUP BY ALL)
SELECT *, 100.0 * total_volume / sum(total_volume) OVER (PARTITION BY symbol, session_date) AS share FROM v"""

FILLS_MERGED = f"""WITH {_TRADES.strip()}
SELECT symbol, time, price, side, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS fills, min(id) AS first_id
FROM t GROUP BY symbol, time, price, side"""

TRADING_TOTALS = f"""WITH {_TRADES.strip()},
s AS (SELECT symbol, count(DISTINCT CAST(timezone('UTC', time) + INTERVAL 7 HOUR AS DATE)) AS sessions,
             CAST(coalesce(sum(volume) FILTER (WHERE match_type <> 'PT'), 0) AS BIGINT) AS matched_volume,
             CAST(coalesce(sum(volume) FILTER (WHERE match_type = 'PT'), 0) AS BIGINT) AS block_volume,
             count(*) FILTER (WHERE match_type <> 'PT') AS matched_trades,
             count(*) FILTER (WHERE match_type = 'PT') AS block_trades
      FROM t GROUP BY symbol)
SELECT symbol, sessions, matched_volume, block_volume, matched_volume / sessions AS avg_matched_volume,
       matched_trades, block_trades,
       CASE WHEN matched_trades = 0 THEN NULL ELSE matched_volume / matched_trades END AS avg_trade_size
FROM s"""

_NAV_POINTS = """
pts AS (SELECT short_name, h.date AS date, arg_max(h.nav, pos) AS nav
        FROM (SELECT short_name, unnest(nav_history) AS h, generate_subscripts(nav_history, 1) AS pos FROM funds)
        WHERE h.nav IS NOT NULL AND NOT isnan(h.nav) GROUP BY short_name, h.date)"""

FUND_CALENDAR_YEAR_RETURNS = f"""WITH {_NAV_POINTS.strip()}
SELECT short_name, CAST(year(date) AS INTEGER) AS year,
       100.0 * (arg_max(nav, date) - arg_min(nav, date)) / arg_min(nav, date) AS ret
FROM pts GROUP BY short_name, year(date)"""

LAST_CLOSE_CARRIED = f"""WITH {_MERGED.strip()}
SELECT symbol, time, close,
       last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY time
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_filled
FROM merged"""

CLOSE_ZSCORE_OUTLIERS = f"""WITH {_MERGED.strip()},
z AS (SELECT symbol, time, close, (close - avg(close) OVER (PARTITION BY symbol))
                                  / stddev_samp(close) OVER (PARTITION BY symbol) AS z FROM merged)
SELECT symbol, time, close, z FROM z WHERE abs(z) > 3 AND isfinite(z)"""

TOPIC_IN_TITLES = """
SELECT source, count(*) AS mentions, count(DISTINCT regexp_replace(url, '[?].*$', '')) AS articles
FROM articles WHERE strpos(lower(nfc_normalize(title)), nfc_normalize('ngân hàng')) > 0 GROUP BY source"""

_CLEAN_RETURNS = f"""{_MERGED.strip()},
c AS (SELECT symbol, time, close, close / lag(close) OVER (PARTITION BY symbol ORDER BY time) - 1 AS r
      FROM merged WHERE close IS NOT NULL)"""

ROLLING_30_VOLATILITY = f"""WITH {_CLEAN_RETURNS}
SELECT symbol, time,
       CASE WHEN count(r) OVER w = 30 THEN stddev_samp(r) OVER w * sqrt(252) END AS vol,
       CASE WHEN count(r) OVER w = 30 THEN stddev_samp(r) OVER w * 100 END AS vol_pct
FROM c WINDOW w AS (PARTITION BY symbol ORDER BY time ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

CALENDAR_RETURNS = f"""WITH {_CLEAN_RETURNS},
p AS (SELECT symbol, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month, r
      FROM c WHERE r IS NOT NULL)
SELECT symbol, year, month, product(1 + r) - 1 AS ret FROM p GROUP BY symbol, year, month
UNION ALL
SELECT symbol, year, 0 AS month, product(1 + r) - 1 AS ret FROM p GROUP BY symbol, year"""

IN_GROUP_NOT_OTHER = """
SELECT DISTINCT symbol FROM listing
WHERE coalesce(list_contains(index_groups, 'ALLX'), false) AND NOT coalesce(list_contains(index_groups, 'TOP30X'), false)"""

HOLDER_CONCENTRATION = """
WITH latest AS (SELECT * FROM profiles QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC) = 1),
h AS (SELECT DISTINCT symbol, u.h.name AS name, u.h.total_shares AS shares, u.h.rate AS rate, u.h.date AS date
      FROM (SELECT symbol, unnest(holders) AS h FROM latest) u WHERE u.h.rate IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY rate DESC, name ASC) AS rk FROM h)
SELECT symbol, count(*) AS holders, sum(rate) FILTER (WHERE rk <= 10) AS top10_rate,
       any_value(name) FILTER (WHERE rk = 1) AS top_holder
FROM r GROUP BY symbol"""

ORACLES: dict[str, str] = {
    "universe_filter": UNIVERSE_SYMBOLS,
    "upsert_bars": LATEST_BAR_PER_SESSION,
    "moving_averages": MOVING_AVERAGES,
    "above_ma_flags": ABOVE_AVERAGE_FLAGS,
    "breadth_counts": BREADTH_COUNTS,
    "market_breadth": MARKET_BREADTH,
    "sector_breadth": SECTOR_BREADTH,
    "new_highs_lows": YEAR_HIGHS_LOWS,
    "breadth_thrust": TEN_BAR_BREADTH_THRUST,
    "index_series": INDEX_CLOSE,
    "breadth_with_index": BREADTH_WITH_INDEX,
    "breadth_report": BREADTH_REPORT,
    "collect_panel": COLLECT_PANEL,
    "incremental_start": INCREMENTAL_START,
    "advance_decline": ADVANCE_DECLINE,
    "returns": DAILY_RETURNS,
    "change_distribution": CHANGE_BUCKETS,
    "drawdown": DRAWDOWN,
    "session_stats": SESSION_STATS,
    "net_flow": NET_FLOW_BY_SYMBOL,
    "exchange_summary": EXCHANGE_SESSIONS,
    "volume_by_price": VOLUME_AT_PRICE,
    "aggregate_trades": FILLS_MERGED,
    "trading_summary": TRADING_TOTALS,
    "fill_missing": LAST_CLOSE_CARRIED,
    "zscore_outliers": CLOSE_ZSCORE_OUTLIERS,
    "rolling_volatility": ROLLING_30_VOLATILITY,
    "period_returns": CALENDAR_RETURNS,
    "group_difference": IN_GROUP_NOT_OTHER,
    "ownership_concentration": HOLDER_CONCENTRATION,
} | PRICE_ORACLES
