-- Correlation of daily returns of every two coins over the days that both have.
WITH c AS (
  SELECT coin, CAST("timestamp" AS DATE) AS date, arg_max(price, ("timestamp", seq)) AS close
  FROM price_ticks
  WHERE coin IS NOT NULL AND "timestamp" IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0
  GROUP BY coin, CAST("timestamp" AS DATE)
),
r AS (SELECT b.coin, b.date, (b.close - a.close) / a.close AS r FROM c a JOIN c b ON a.coin = b.coin AND b.date = a.date + 1)
SELECT a.coin AS coin_a, b.coin AS coin_b, count(*) AS days,
  CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM r a JOIN r b ON a.date = b.date AND a.coin < b.coin GROUP BY a.coin, b.coin HAVING count(*) >= 2
