-- Coins whose greatest return in the last hour exceeds 0.10.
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
p AS (SELECT *, (price - lag(price) OVER w) / lag(price) OVER w AS pct_change FROM s WINDOW w AS (PARTITION BY coin ORDER BY "timestamp", seq))
SELECT coin, max(pct_change) AS max_pct_change FROM p
WHERE "timestamp" >= (SELECT max("timestamp") FROM s) - INTERVAL 1 HOUR
GROUP BY coin HAVING max(pct_change) > 0.10e0
