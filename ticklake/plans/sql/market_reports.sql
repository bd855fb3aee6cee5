-- Top coins by market cap, big one-hour movers and the sentiment correlation as one table.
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
latest AS (SELECT max("timestamp") AS t FROM s),
m AS (
  SELECT coin, avg(market_cap) AS v FROM s WHERE "timestamp" >= (SELECT t FROM latest) - INTERVAL 24 HOUR GROUP BY coin
),
top AS (
  SELECT 'top_market_cap' AS report, CAST(row_number() OVER (ORDER BY v DESC, coin) AS INTEGER) AS rank, coin, v AS value
  FROM m ORDER BY v DESC, coin LIMIT 10
),
p AS (SELECT *, (price - lag(price) OVER w) / lag(price) OVER w AS pct_change FROM s WINDOW w AS (PARTITION BY coin ORDER BY "timestamp", seq)),
mv AS (
  SELECT 'big_mover' AS report, CAST(NULL AS INTEGER) AS rank, coin, max(pct_change) AS value FROM p
  WHERE "timestamp" >= (SELECT t FROM latest) - INTERVAL 1 HOUR GROUP BY coin HAVING max(pct_change) > 0.10e0
),
q AS (SELECT sentiment AS x, pct_change AS y FROM p WHERE pct_change IS NOT NULL),
cr AS (
  SELECT 'sentiment_corr' AS report, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS coin,
    CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS value
  FROM q
)
SELECT * FROM top UNION ALL SELECT * FROM mv UNION ALL SELECT * FROM cr
