-- Ten coins with the greatest mean market cap over the 24 hours up to the latest tick.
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
m AS (
  SELECT coin, avg(market_cap) AS avg_market_cap FROM s
  WHERE "timestamp" >= (SELECT max("timestamp") FROM s) - INTERVAL 24 HOUR
  GROUP BY coin
)
SELECT CAST(row_number() OVER (ORDER BY avg_market_cap DESC, coin) AS INTEGER) AS rank, coin, avg_market_cap
FROM m ORDER BY avg_market_cap DESC, coin LIMIT 10
