-- Every tick joined to each hourly window whose inclusive bounds contain it.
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
h AS (
  SELECT coin, date_trunc('hour', "timestamp") AS window_start_1h,
    date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end_1h, avg(price) AS rolling_avg_1h
  FROM s GROUP BY coin, date_trunc('hour', "timestamp")
)
SELECT s.seq, s.coin, s."timestamp", s.price, h.window_start_1h, h.rolling_avg_1h
FROM s JOIN h ON s.coin = h.coin AND s."timestamp" BETWEEN h.window_start_1h AND h.window_end_1h
