-- RSI signal entering the overbought or oversold zone.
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
  SELECT *, row_number() OVER w AS n, coalesce(price - lag(price) OVER w, 0e0) AS d FROM s WINDOW w AS (PARTITION BY coin ORDER BY "timestamp", seq)
),
g AS (
  SELECT *,
    avg(greatest(d, 0e0)) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g,
    avg(greatest(-d, 0e0)) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l
  FROM d WINDOW w AS (PARTITION BY coin ORDER BY "timestamp", seq)
),
r AS (
  SELECT *, CASE WHEN n < 14 THEN NULL
                 WHEN l = 0 THEN CASE WHEN g > 0 THEN 100e0 END
                 ELSE 100e0 - 100e0 / (1e0 + g / l) END AS rsi
  FROM g
),
sg AS (
  SELECT *, CASE WHEN rsi > 70 THEN 'Overbought' WHEN rsi < 30 THEN 'Oversold' ELSE 'Neutral' END AS rsi_signal FROM r
),
pv AS (
  SELECT *, coalesce(lag(rsi_signal) OVER w, 'Neutral') AS prev_signal FROM sg WINDOW w AS (PARTITION BY coin ORDER BY "timestamp", seq)
)
SELECT seq, coin, "timestamp", price, rsi, rsi_signal
FROM pv WHERE rsi_signal IN ('Overbought', 'Oversold') AND rsi_signal <> prev_signal
