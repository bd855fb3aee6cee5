-- Ticks more than three sample deviations from the mean of the 20 ticks before.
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
a AS (
  SELECT *, row_number() OVER w AS n,
    avg(price) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS mean_20,
    stddev_samp(price) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS std_20
  FROM s WINDOW w AS (PARTITION BY coin ORDER BY "timestamp", seq)
)
SELECT seq, coin, "timestamp", price, mean_20, std_20, (price - mean_20) / std_20 AS z
FROM a
WHERE n >= 21 AND std_20 > 0 AND abs(price - mean_20) > 3e0 * std_20
