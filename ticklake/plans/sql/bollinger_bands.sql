-- 20-tick Bollinger bands: mean price plus and minus two sample deviations.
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
b AS (
  SELECT *, row_number() OVER w AS n,
    avg(price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m,
    stddev_samp(price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd
  FROM s WINDOW w AS (PARTITION BY coin ORDER BY "timestamp", seq)
)
SELECT seq, coin, "timestamp", price,
  CASE WHEN n >= 20 THEN m END AS bb_middle,
  CASE WHEN n >= 20 THEN m + 2e0 * sd END AS bb_upper,
  CASE WHEN n >= 20 THEN m - 2e0 * sd END AS bb_lower
FROM b
