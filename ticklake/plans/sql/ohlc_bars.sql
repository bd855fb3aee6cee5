-- OHLC bars per coin for 1H, 4H, 1D, 1W and 1M timeframes.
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
  SELECT coin, seq, "timestamp", price, '1H' AS timeframe, date_trunc('hour', "timestamp") AS bar_start FROM s
  UNION ALL SELECT coin, seq, "timestamp", price, '4H',
    date_trunc('day', "timestamp") + to_hours(CAST(4 * floor(hour("timestamp") / 4) AS BIGINT)) FROM s
  UNION ALL SELECT coin, seq, "timestamp", price, '1D', date_trunc('day', "timestamp") FROM s
  UNION ALL SELECT coin, seq, "timestamp", price, '1W', date_trunc('week', "timestamp") FROM s
  UNION ALL SELECT coin, seq, "timestamp", price, '1M', date_trunc('month', "timestamp") FROM s
)
SELECT coin, timeframe, bar_start,
  arg_min(price, ("timestamp", seq)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, ("timestamp", seq)) AS close, count(*) AS ticks
FROM b GROUP BY coin, timeframe, bar_start
