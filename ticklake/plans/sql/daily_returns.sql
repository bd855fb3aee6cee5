-- Daily close per coin and its return over the previous day with ticks.
WITH s AS (
  SELECT seq, coin, "timestamp", price,
    CASE WHEN sentiment IS NULL OR isnan(sentiment) THEN 0e0 ELSE sentiment END AS sentiment
  FROM price_ticks
  WHERE coin IS NOT NULL AND "timestamp" IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND price > 0
),
c AS (
  SELECT coin, CAST("timestamp" AS DATE) AS date, arg_max(price, ("timestamp", seq)) AS close
  FROM s GROUP BY coin, CAST("timestamp" AS DATE)
)
SELECT coin, date, close, close / lag(close) OVER (PARTITION BY coin ORDER BY date) - 1e0 AS daily_return FROM c
