-- Every tick's sentiment against its tick-to-tick return (first ticks excluded).
WITH s AS (
  SELECT seq, coin, "timestamp", price,
    CASE WHEN sentiment IS NULL OR isnan(sentiment) THEN 0e0 ELSE sentiment END AS sentiment
  FROM price_ticks
  WHERE coin IS NOT NULL AND "timestamp" IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND price > 0
),
p AS (
  SELECT *, (price - lag(price) OVER w) / lag(price) OVER w AS pct_change FROM s
  WINDOW w AS (PARTITION BY coin ORDER BY "timestamp", seq)
)
SELECT seq, coin, "timestamp", sentiment, pct_change FROM p WHERE pct_change IS NOT NULL
