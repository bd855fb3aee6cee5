-- One row per coin entry of every aggregator body that is an object of objects.
WITH e AS (
  SELECT p.request_id, p.cycle_ts, j.key AS coin, j.value AS entry, json_type(j.value) AS t
  FROM market_payloads p,
       json_each(CASE WHEN json_valid(p.body) AND json_type(p.body) = 'OBJECT' THEN p.body ELSE '{}' END) j
),
ok AS (SELECT request_id FROM e GROUP BY request_id HAVING bool_and(t = 'OBJECT'))
SELECT e.request_id, e.cycle_ts, e.coin,
  CASE WHEN json_type(entry, '$.usd') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(entry, '$.usd') AS DOUBLE) END AS usd,
  coalesce(CASE WHEN json_type(entry, '$.usd_market_cap') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(entry, '$.usd_market_cap') AS DOUBLE) END, 0e0) AS usd_market_cap,
  coalesce(CASE WHEN json_type(entry, '$.usd_24h_vol') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(entry, '$.usd_24h_vol') AS DOUBLE) END, 0e0) AS usd_24h_vol,
  coalesce(CASE WHEN json_type(entry, '$.usd_24h_change') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(entry, '$.usd_24h_change') AS DOUBLE) END, 0e0) AS usd_24h_change
FROM e JOIN ok USING (request_id)
