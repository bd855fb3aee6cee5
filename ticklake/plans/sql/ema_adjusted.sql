-- Bias-adjusted EMAs (spans 12 and 26): running weighted sums over their weights.
WITH RECURSIVE s AS (
  SELECT seq, coin, "timestamp", price,
    CASE WHEN market_cap IS NULL OR isnan(market_cap) THEN 0e0 ELSE market_cap END AS market_cap,
    CASE WHEN vol_24h IS NULL OR isnan(vol_24h) THEN 0e0 ELSE vol_24h END AS vol_24h,
    CASE WHEN change_24h IS NULL OR isnan(change_24h) THEN 0e0 ELSE change_24h END AS change_24h,
    CASE WHEN sentiment IS NULL OR isnan(sentiment) THEN 0e0 ELSE sentiment END AS sentiment
  FROM price_ticks
  WHERE coin IS NOT NULL AND "timestamp" IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND price > 0
),
n AS (SELECT *, row_number() OVER w AS n FROM s WINDOW w AS (PARTITION BY coin ORDER BY "timestamp", seq)),
e AS (
  SELECT coin, n, seq, "timestamp", price, price AS a12, 1e0 AS w12, price AS a26, 1e0 AS w26 FROM n WHERE n = 1
  UNION ALL
  SELECT n.coin, n.n, n.seq, n."timestamp", n.price,
    (1e0 - 2e0 / 13e0) * e.a12 + n.price, (1e0 - 2e0 / 13e0) * e.w12 + 1e0,
    (1e0 - 2e0 / 27e0) * e.a26 + n.price, (1e0 - 2e0 / 27e0) * e.w26 + 1e0
  FROM e JOIN n ON n.coin = e.coin AND n.n = e.n + 1
)
SELECT seq, coin, "timestamp", price, a12 / w12 AS ema_12, a26 / w26 AS ema_26 FROM e
