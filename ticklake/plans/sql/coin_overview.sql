-- Latest price, last change, recent high and low and latest RSI signal per coin.
WITH s AS (
  SELECT seq, coin, "timestamp", price,
    CASE WHEN market_cap IS NULL OR isnan(market_cap) THEN 0e0 ELSE market_cap END AS market_cap,
    CASE WHEN vol_24h IS NULL OR isnan(vol_24h) THEN 0e0 ELSE vol_24h END AS vol_24h,
    CASE WHEN change_24h IS NULL OR isnan(change_24h) THEN 0e0 ELSE change_24h END AS change_24h,
    CASE WHEN sentiment IS NULL OR isnan(sentiment) THEN 0e0 ELSE sentiment END AS sentiment
  FROM price_ticks
  WHERE coin IS NOT NULL AND "timestamp" IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND price > 0
),
d AS (
  SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY coin) AS cnt,
    coalesce(price - lag(price) OVER w, 0e0) AS d, lag(price) OVER w AS prev
  FROM s WINDOW w AS (PARTITION BY coin ORDER BY "timestamp", seq)
),
g AS (
  SELECT *,
    avg(greatest(d, 0e0)) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g,
    avg(greatest(-d, 0e0)) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l,
    max(price) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS hi,
    min(price) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS lo
  FROM d WINDOW w AS (PARTITION BY coin ORDER BY "timestamp", seq)
),
last AS (SELECT * FROM g WHERE n = cnt),
r AS (
  SELECT *, CASE WHEN cnt < 20 THEN NULL
                 WHEN l = 0 THEN CASE WHEN g > 0 THEN 100e0 END
                 ELSE 100e0 - 100e0 / (1e0 + g / l) END AS rsi
  FROM last
)
SELECT coin, price AS latest_price,
  CASE WHEN prev IS NULL THEN 0e0 ELSE price - prev END AS price_change,
  CASE WHEN prev IS NULL THEN 0e0 ELSE (price - prev) / prev * 100e0 END AS change_pct,
  CASE WHEN cnt > 1 THEN hi END AS high_recent,
  CASE WHEN cnt > 1 THEN lo END AS low_recent,
  rsi,
  CASE WHEN rsi > 70 THEN 'Overbought' WHEN rsi < 30 THEN 'Oversold' ELSE 'Neutral' END AS rsi_signal
FROM r
