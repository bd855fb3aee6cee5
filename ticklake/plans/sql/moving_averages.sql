-- Trailing 7/20/50-tick mean price per coin, partial frames from tick 1.
WITH s AS (
  SELECT seq, coin, "timestamp", price,
    CASE WHEN market_cap IS NULL OR isnan(market_cap) THEN 0e0 ELSE market_cap END AS market_cap,
    CASE WHEN vol_24h IS NULL OR isnan(vol_24h) THEN 0e0 ELSE vol_24h END AS vol_24h,
    CASE WHEN change_24h IS NULL OR isnan(change_24h) THEN 0e0 ELSE change_24h END AS change_24h,
    CASE WHEN sentiment IS NULL OR isnan(sentiment) THEN 0e0 ELSE sentiment END AS sentiment
  FROM price_ticks
  WHERE coin IS NOT NULL AND "timestamp" IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND price > 0
)
SELECT seq, coin, "timestamp", price,
  avg(price) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7,
  avg(price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma_20,
  avg(price) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ma_50
FROM s
WINDOW w AS (PARTITION BY coin ORDER BY "timestamp", seq)
