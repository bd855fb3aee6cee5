-- Every order with the latest cleaned tick of its coin at or before its time.
WITH t AS (
  SELECT coin, "timestamp", seq, price FROM price_ticks
  WHERE coin IS NOT NULL AND "timestamp" IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0
),
m AS (
  SELECT o.account_id, o.seq, arg_max(t.price, (t."timestamp", t.seq)) AS market_price, arg_max(t.seq, (t."timestamp", t.seq)) AS tick_seq
  FROM trade_orders o JOIN t ON t.coin = o.coin AND t."timestamp" <= o.ts
  GROUP BY o.account_id, o.seq
)
SELECT o.account_id, o.seq, o.coin, o.ts, m.market_price, m.tick_seq
FROM trade_orders o LEFT JOIN m USING (account_id, seq)
WHERE o.coin IS NOT NULL
