-- Mean of the valid aggregator and exchange quotes per coin and cycle.
WITH e AS (
  SELECT p.request_id, p.cycle_ts, j.key AS coin, j.value AS entry, json_type(j.value) AS t
  FROM market_payloads p,
       json_each(CASE WHEN json_valid(p.body) AND json_type(p.body) = 'OBJECT' THEN p.body ELSE '{}' END) j
),
ok AS (SELECT request_id FROM e GROUP BY request_id HAVING bool_and(t = 'OBJECT')),
q AS (
  SELECT e.coin, e.cycle_ts,
    CASE WHEN json_type(entry, '$.usd') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(entry, '$.usd') AS DOUBLE) END AS price
  FROM e JOIN ok USING (request_id)
  UNION ALL
  SELECT s.coin, p.cycle_ts,
    CASE WHEN json_valid(p.body) AND json_type(p.body) = 'OBJECT' AND json_type(p.body, '$.last') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(p.body, '$.last') AS DOUBLE) END
  FROM exchange_payloads p JOIN market_symbols s ON p.symbol = s.symbol
  WHERE s.symbol LIKE '%/USDT'
)
SELECT coin, cycle_ts, avg(price) AS price, count(*) AS n_quotes
FROM q WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
GROUP BY coin, cycle_ts
