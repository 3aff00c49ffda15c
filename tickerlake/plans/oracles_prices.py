"""Reference SQL (DuckDB dialect) for the jobs over restated bars, quotes, futures, dividends, past returns and peers.

As in ``oracles``, each constant states a definition as plainly as possible, with
joins and subqueries that the Spark jobs avoid.
"""

from __future__ import annotations

_LATEST = """
latest AS (
  SELECT symbol, time, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM bars QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY fetched_at DESC) = 1
)"""

_TRADES = """
t AS (
  SELECT *, CAST(timezone('UTC', time) + INTERVAL 7 HOUR AS DATE) AS session_date FROM ticks
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1
)"""

_BOOK = """
b AS (SELECT *, CAST(timezone('UTC', time) + INTERVAL 7 HOUR AS DATE) AS session_date FROM book_events)"""


def _price(column: str) -> str:
    return f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END * adj_factor AS {column}"


REBASED_BARS = f"""
WITH r AS (SELECT DISTINCT symbol, time, open, high, low, close, volume, fetched_at FROM bars),
f AS (SELECT symbol, fetched_at, lag(fetched_at) OVER (PARTITION BY symbol ORDER BY fetched_at) AS before
      FROM (SELECT DISTINCT symbol, fetched_at FROM r)),
g AS (SELECT f.symbol, f.fetched_at, arg_max(a.close / b.close, a.time) AS factor
      FROM f JOIN r a USING (symbol, fetched_at) JOIN r b ON b.symbol = f.symbol AND b.fetched_at = f.before AND b.time = a.time
      WHERE isfinite(a.close) AND a.close > 0 AND isfinite(b.close) AND b.close > 0 GROUP BY ALL),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY fetched_at DESC) = 1),
p AS (SELECT l.symbol, l.fetched_at, product(g.factor) AS adj_factor
      FROM (SELECT DISTINCT symbol, fetched_at FROM l) l JOIN g ON g.symbol = l.symbol AND g.fetched_at > l.fetched_at GROUP BY ALL),
j AS (SELECT l.*, coalesce(p.adj_factor, 1.0) AS adj_factor FROM l LEFT JOIN p USING (symbol, fetched_at))
SELECT symbol, time, {", ".join(map(_price, ("open", "high", "low", "close")))}, volume, fetched_at, adj_factor FROM j"""

FETCH_LOG = """
WITH r AS (SELECT symbol, time, volume, open, high, low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
                  CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date
           FROM bars QUALIFY row_number() OVER (PARTITION BY symbol, time, CAST(timezone('UTC', fetched_at) AS DATE) ORDER BY fetched_at DESC) = 1),
c AS (SELECT *, lag(time) OVER w IS NULL AS is_new,
             (lag(open) OVER w, lag(high) OVER w, lag(low) OVER w, lag(close) OVER w, lag(volume) OVER w)
               IS NOT DISTINCT FROM (open, high, low, close, volume) AS same
      FROM r WINDOW w AS (PARTITION BY symbol, time ORDER BY fetch_date)),
d AS (SELECT fetch_date, count(DISTINCT symbol) AS symbols, count(*) AS bars, count(*) FILTER (WHERE is_new) AS added,
             count(*) FILTER (WHERE NOT is_new AND NOT same) AS corrected, count(*) FILTER (WHERE NOT is_new AND same) AS unchanged, max(time) AS latest
      FROM c GROUP BY ALL)
SELECT fetch_date, symbols, bars, added, corrected, unchanged, CAST(sum(added) OVER (ORDER BY fetch_date) AS BIGINT) AS stored_bars,
       max(latest) OVER (ORDER BY fetch_date) AS last_session
FROM d"""

_DECIMAL = "CAST(CAST({} AS VARCHAR) AS DECIMAL(18,6))"

TRADES_AT_QUOTES = f"""
WITH {_TRADES.strip()}, {_BOOK.strip()},
bids AS (SELECT symbol, session_date, time, max(price_1) AS bid FROM b WHERE side = 'B' AND price_1 IS NOT NULL GROUP BY ALL),
asks AS (SELECT symbol, session_date, time, min(price_1) AS ask FROM b WHERE side = 'S' AND price_1 IS NOT NULL GROUP BY ALL),
q AS (SELECT t.*, bid FROM t ASOF LEFT JOIN bids ON t.symbol = bids.symbol AND t.session_date = bids.session_date AND t.time >= bids.time
      WHERE match_type = 'LO'),
m AS (SELECT q.*, ask, {_DECIMAL.format("bid")} + {_DECIMAL.format("ask")} AS both_sides, 2 * {_DECIMAL.format("price")} AS twice
      FROM q ASOF LEFT JOIN asks ON q.symbol = asks.symbol AND q.session_date = asks.session_date AND q.time >= asks.time)
SELECT id, symbol, time, price, volume, side, bid, ask, CAST(both_sides AS DOUBLE) / 2 AS mid,
       CASE WHEN twice > both_sides THEN 'B' WHEN twice < both_sides THEN 'S' END AS inferred_side,
       CASE WHEN both_sides > 0 THEN 20000 * CAST(abs(twice - both_sides) AS DOUBLE) / CAST(both_sides AS DOUBLE) END AS effective_spread_bps
FROM m"""


def _levels(side: str, name: str) -> str:
    return ", ".join(f"{side}.price_{n} AS {name}_price_{n}, {side}.volume_{n} AS {name}_vol_{n}" for n in (1, 2, 3))


def _last_update(side: str) -> str:
    order = ", ".join(f"price_{n} DESC NULLS LAST, volume_{n} DESC NULLS LAST" for n in (1, 2, 3))
    return (f"(SELECT * FROM b WHERE side = '{side}' QUALIFY row_number() OVER "
            f"(PARTITION BY symbol, session_date ORDER BY time DESC, {order}) = 1)")


SESSION_PRICE_BOARD = f"""
WITH {_LATEST.strip()}, {_TRADES.strip()}, {_BOOK.strip()},
s AS (SELECT symbol, session_date, arg_min(price, (time, id)) AS open_price, max(price) AS high_price, min(price) AS low_price,
             arg_max(price, (time, id)) AS close_price, arg_max(volume, (time, id)) AS volume_last,
             CAST(sum(volume) AS BIGINT) AS volume_accumulated, sum(price * volume) AS traded
      FROM t WHERE match_type <> 'PT' GROUP BY ALL),
p AS (SELECT s.*, latest.close AS reference_price
      FROM s ASOF LEFT JOIN (SELECT * FROM latest WHERE close > 0) latest ON s.symbol = latest.symbol AND s.session_date > latest.time)
SELECT p.symbol, p.session_date, upper(trim(l.exchange)) AS exchange, reference_price, open_price, high_price, low_price, close_price,
       traded / volume_accumulated AS average_price, volume_accumulated, volume_last, traded * 1000 AS total_value,
       close_price - reference_price AS price_change, 100 * (close_price - reference_price) / reference_price AS percent_change,
       {_levels("x", "bid")}, {_levels("y", "ask")}, f.buy_vol AS foreign_buy_volume, f.sell_vol AS foreign_sell_volume
FROM p LEFT JOIN {_last_update("B")} x USING (symbol, session_date) LEFT JOIN {_last_update("S")} y USING (symbol, session_date)
LEFT JOIN (SELECT DISTINCT symbol, trading_date, buy_vol, sell_vol FROM flows WHERE investor = 'foreign') f
  ON f.symbol = p.symbol AND f.trading_date = p.session_date
LEFT JOIN listing l ON l.symbol = p.symbol"""

FRONT_MONTH_FUTURES = """
WITH d AS (SELECT * FROM derivative_bars QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY fetched_at DESC) = 1),
b AS (SELECT * FROM d WHERE close IS NOT NULL AND NOT isnan(close)),
f AS (SELECT c.underlying_symbol, s.time, arg_min(c.symbol, (c.last_trading_date, c.symbol)) AS contract
      FROM (SELECT DISTINCT time FROM b) s JOIN derivatives c ON c.kind = 'future' AND s.time BETWEEN c.first_trading_date AND c.last_trading_date
      GROUP BY ALL),
r AS (SELECT f.*, b.close, b.volume, b.open_interest, lag(f.contract) OVER w AS old, lag(f.time) OVER w AS until_time
      FROM f JOIN b ON b.symbol = f.contract AND b.time = f.time WINDOW w AS (PARTITION BY underlying_symbol ORDER BY f.time)),
g AS (SELECT *, CASE WHEN old <> contract THEN coalesce(
        (SELECT arg_max(n.close - o.close, n.time) FROM b n JOIN b o ON o.time = n.time
         WHERE n.symbol = r.contract AND o.symbol = r.old AND n.time <= r.until_time), 0) ELSE 0 END AS gap FROM r)
SELECT underlying_symbol, time, contract, close,
       close + coalesce(sum(gap) OVER (PARTITION BY underlying_symbol ORDER BY time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS adj_close,
       volume, open_interest
FROM g"""

TRAILING_DIVIDENDS = f"""
WITH {_LATEST.strip()},
p AS (SELECT symbol, events FROM profiles QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC) = 1),
e AS (SELECT DISTINCT symbol, unnest(events) AS e FROM p),
s AS (SELECT l.symbol, l.time, sum(e.e.value) AS paid FROM latest l JOIN e ON e.symbol = l.symbol AND e.e.event_type = 'cash_dividend'
        AND e.e.ex_right_date > l.time - INTERVAL 365 DAY AND e.e.ex_right_date <= l.time GROUP BY ALL),
d AS (SELECT l.*, CASE WHEN p.symbol IS NOT NULL THEN coalesce(s.paid, 0) END AS dividends_12m
      FROM latest l LEFT JOIN s USING (symbol, time) LEFT JOIN p ON p.symbol = l.symbol)
SELECT symbol, time, close, dividends_12m, CASE WHEN close > 0 THEN 100 * dividends_12m / (close * 1000) END AS dividend_yield FROM d"""

MOMENTUM_GROUPS = f"""
WITH {_LATEST.strip()},
u AS (SELECT symbol FROM listing WHERE upper(exchange) = 'HOSE' AND lower(type) = 'stock' AND regexp_full_match(symbol, '\\p{{L}}{{3}}')),
p AS (SELECT symbol, CAST(date_trunc('month', time) AS DATE) AS m, arg_max(close, time) AS close
      FROM latest WHERE close > 0 AND symbol IN (FROM u) GROUP BY ALL),
s AS (SELECT p.m, p.symbol, b.close / y.close AS score, n.close / p.close - 1 AS r
      FROM p JOIN p b ON b.symbol = p.symbol AND b.m = p.m - INTERVAL 1 MONTH JOIN p y ON y.symbol = p.symbol AND y.m = p.m - INTERVAL 12 MONTH
      JOIN p n ON n.symbol = p.symbol AND n.m = p.m + INTERVAL 1 MONTH),
k AS (SELECT *, CAST(floor(10 * (row_number() OVER (PARTITION BY m ORDER BY score, symbol) - 1) / count(*) OVER (PARTITION BY m)) + 1 AS INT) AS decile
      FROM s),
g AS (SELECT m, decile, count(*) AS stocks, avg(r) AS mean_return FROM k GROUP BY ALL),
i AS (SELECT CAST(date_trunc('month', time) AS DATE) AS m, arg_max(close, time) AS close FROM index_bars WHERE index_code = 'XALLIDX' AND close > 0
      GROUP BY ALL)
SELECT CAST(g.m + INTERVAL 1 MONTH AS DATE) AS month, decile, stocks, mean_return,
       product(1 + mean_return) OVER (PARTITION BY decile ORDER BY g.m) - 1 AS cum_return, n.close / i.close - 1 AS index_return
FROM g LEFT JOIN i ON i.m = g.m LEFT JOIN i n ON n.m = g.m + INTERVAL 1 MONTH"""

INDUSTRY_PEERS = """
WITH v AS (FROM statements UNPIVOT INCLUDE NULLS (value FOR period IN (COLUMNS('^y[0-9]{4}_q[1-4]$')))),
n AS (SELECT symbol, CAST(period[2:5] AS INT) AS year, CAST(period[8:8] AS INT) AS quarter, item_id,
             CASE WHEN NOT isnan(value) THEN value END AS value
      FROM v WHERE (report = 'income_statement' AND item_id IN ('net_profit', 'net_revenue'))
                OR (report = 'balance_sheet' AND item_id IN ('equity', 'short_term_debt', 'long_term_debt'))
      QUALIFY row_number() OVER (PARTITION BY symbol, period, report, item_id ORDER BY row_number) = 1),
w AS (PIVOT n ON item_id IN ('net_profit', 'net_revenue', 'equity', 'short_term_debt', 'long_term_debt') USING any_value(value)
      GROUP BY symbol, year, quarter),
y AS (SELECT w.*, CASE WHEN count(net_profit) OVER q4 = 4 THEN sum(net_profit) OVER q4 END AS year_profit
      FROM w WINDOW q4 AS (PARTITION BY symbol ORDER BY year * 4 + quarter RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)),
m AS (SELECT symbol, year, quarter, 'net_margin' AS metric, 100 * net_profit / nullif(net_revenue, 0) AS value FROM y
      UNION ALL SELECT symbol, year, quarter, 'roe', 100 * year_profit / nullif(equity, 0) FROM y
      UNION ALL SELECT symbol, year, quarter, 'debt_to_equity', (short_term_debt + long_term_debt) / nullif(equity, 0) FROM y)
SELECT m.symbol, icb_code, year, quarter, metric, value, count(*) OVER p AS peers, median(value) OVER p AS industry_median,
       rank() OVER (PARTITION BY icb_code, year, quarter, metric ORDER BY value DESC) AS rank
FROM m JOIN listing l ON l.symbol = m.symbol WHERE value IS NOT NULL AND icb_code IS NOT NULL
WINDOW p AS (PARTITION BY icb_code, year, quarter, metric)"""

PRICE_ORACLES = {
    "rebase_restated_history": REBASED_BARS,
    "replay_fetches": FETCH_LOG,
    "trade_quote_match": TRADES_AT_QUOTES,
    "price_board": SESSION_PRICE_BOARD,
    "futures_front_month": FRONT_MONTH_FUTURES,
    "dividend_yield": TRAILING_DIVIDENDS,
    "momentum_deciles": MOMENTUM_GROUPS,
    "peer_comparison": INDUSTRY_PEERS,
}
