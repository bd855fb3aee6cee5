-- Cleaned ticks dated 2026-03-08 through 2026-03-14.
WITH c AS (
  SELECT seq, coin, price,
    CASE WHEN market_cap IS NULL OR isnan(market_cap) THEN 0e0 ELSE market_cap END AS market_cap,
    CASE WHEN vol_24h IS NULL OR isnan(vol_24h) THEN 0e0 ELSE vol_24h END AS vol_24h,
    CASE WHEN change_24h IS NULL OR isnan(change_24h) THEN 0e0 ELSE change_24h END AS change_24h,
    CASE WHEN sentiment IS NULL OR isnan(sentiment) THEN 0e0 ELSE sentiment END AS sentiment,
    "timestamp", CAST("timestamp" AS DATE) AS date
  FROM price_ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
)
SELECT * FROM c WHERE date BETWEEN DATE '2026-03-08' AND DATE '2026-03-14'
