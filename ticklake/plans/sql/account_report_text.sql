-- Display strings of the account report.
WITH RECURSIVE o AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq) AS k FROM trade_orders
),
s AS (
  SELECT account_id, CAST(0 AS BIGINT) AS k, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS TIMESTAMPTZ) AS ts,
    CAST(NULL AS VARCHAR) AS coin, CAST(NULL AS VARCHAR) AS type, CAST(NULL AS DOUBLE) AS amount_usd,
    CAST(NULL AS DOUBLE) AS price, CAST(NULL AS DOUBLE) AS limit_price,
    CAST(NULL AS VARCHAR) AS trade_type, CAST(NULL AS VARCHAR) AS status, CAST(NULL AS DOUBLE) AS quantity,
    CAST(NULL AS DOUBLE) AS total_usd, 100000e0 AS cash_after, CAST(NULL AS DOUBLE) AS position_after,
    CAST(MAP {} AS MAP(VARCHAR, DOUBLE)) AS holdings
  FROM (SELECT DISTINCT account_id FROM trade_orders)
  UNION ALL
  SELECT x.account_id, x.k, x.seq, x.ts, x.coin, x.type, x.amount_usd, x.price, x.limit_price,
    CASE WHEN x.buy THEN 'BUY' WHEN x.lim THEN 'BUY_LIMIT' WHEN x.sell THEN 'SELL' WHEN x.type = 'cancel_all' THEN 'CANCEL_ALL' END,
    CASE WHEN x.buy OR x.sell THEN 'FILLED' WHEN x.lim THEN 'PENDING' WHEN x.type = 'cancel_all' THEN 'ACCEPTED' ELSE 'REJECTED' END,
    CASE WHEN x.buy THEN x.amount_usd / x.price WHEN x.lim THEN x.amount_usd / x.limit_price
         WHEN x.sell THEN least(x.amount_usd / x.price, x.held) END,
    CASE WHEN x.buy OR x.lim THEN x.amount_usd WHEN x.sell THEN least(x.amount_usd / x.price, x.held) * x.price END,
    CASE WHEN x.buy THEN x.cash - x.amount_usd WHEN x.sell THEN x.cash + least(x.amount_usd / x.price, x.held) * x.price ELSE x.cash END,
    CASE WHEN x.coin IS NULL THEN NULL
         WHEN x.buy THEN x.held + x.amount_usd / x.price
         WHEN x.sell THEN x.held - least(x.amount_usd / x.price, x.held)
         ELSE x.held END,
    CASE WHEN x.buy THEN map_concat(x.holdings, MAP {x.coin: x.held + x.amount_usd / x.price})
         WHEN x.sell THEN map_concat(x.holdings, MAP {x.coin: x.held - least(x.amount_usd / x.price, x.held)})
         ELSE x.holdings END
  FROM (
    SELECT o.account_id, o.k, o.seq, o.ts, o.coin, o.type, o.amount_usd, o.price, o.limit_price,
      s.cash_after AS cash, s.holdings,
      coalesce(CASE WHEN o.coin IS NULL THEN NULL ELSE s.holdings[o.coin] END, 0e0) AS held,
      coalesce(o.type = 'buy' AND o.coin IS NOT NULL AND o.amount_usd > 0 AND o.price > 0
               AND s.cash_after >= o.amount_usd, false) AS buy,
      coalesce(o.type = 'buy' AND o.coin IS NOT NULL AND (o.price IS NULL OR o.price = 0) AND o.limit_price > 0
               AND o.amount_usd > 0 AND s.cash_after >= o.amount_usd, false) AS lim,
      coalesce(o.type = 'sell' AND o.coin IS NOT NULL AND o.amount_usd > 0 AND o.price > 0
               AND coalesce(s.holdings[o.coin], 0e0) > 0, false) AS sell
    FROM s JOIN o ON o.account_id = s.account_id AND o.k = s.k + 1
  ) x
),
ledger AS (
  SELECT account_id, seq, ts, coin, type, amount_usd, price, limit_price, trade_type, status, quantity, total_usd,
    cash_after, position_after
  FROM s WHERE k > 0
),
t AS (
  SELECT coin, arg_max(price, ("timestamp", seq)) AS price FROM price_ticks
  WHERE coin IS NOT NULL AND "timestamp" IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0
  GROUP BY coin
),
pos AS (
  SELECT account_id, coin, arg_max(position_after, seq) AS quantity FROM ledger WHERE status = 'FILLED' GROUP BY account_id, coin
),
cash AS (SELECT account_id, arg_max(cash_after, seq) AS cash, count_if(status = 'FILLED') AS trades FROM ledger GROUP BY account_id),
val AS (
  SELECT pos.account_id, pos.coin, pos.quantity, t.price AS latest_price,
    CASE WHEN t.price IS NULL THEN 0e0 ELSE pos.quantity * t.price END AS value
  FROM pos LEFT JOIN t ON pos.coin = t.coin
),
tot AS (SELECT v.account_id, c.cash + sum(v.value) AS total FROM val v JOIN cash c USING (account_id) GROUP BY v.account_id, c.cash),
valuation AS (
  SELECT v.account_id, v.coin, v.quantity, v.latest_price, v.value,
    CASE WHEN tot.total > 0 THEN v.value / tot.total * 100e0 ELSE 0e0 END AS allocation_pct
  FROM val v JOIN tot USING (account_id)
),
summary AS (
  SELECT c.account_id, c.cash, coalesce(h.hv, 0e0) AS holdings_value, c.cash + coalesce(h.hv, 0e0) AS total_value,
    c.cash + coalesce(h.hv, 0e0) - 100000e0 AS pnl, (c.cash + coalesce(h.hv, 0e0) - 100000e0) / 100000e0 * 100e0 AS pnl_pct,
    c.trades
  FROM cash c LEFT JOIN (SELECT account_id, sum(value) AS hv FROM valuation GROUP BY account_id) h USING (account_id)
)
SELECT account_id,
  CASE WHEN pnl > 0 THEN 'profit' WHEN pnl < 0 THEN 'loss' ELSE 'neutral' END AS pnl_class,
  CASE WHEN pnl > 0 THEN '+$' || format('{:,.2f}', pnl) WHEN pnl < 0 THEN '$-' || format('{:,.2f}', abs(pnl)) ELSE '$0.00' END AS pnl_text,
  '$' || format('{:,.2f}', total_value) AS total_text,
  '$' || format('{:,.2f}', cash) AS cash_text,
  format('{:+.2f}', pnl_pct) || '%' AS return_text
FROM summary
