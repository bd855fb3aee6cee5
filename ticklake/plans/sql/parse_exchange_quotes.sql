-- Last prices of listed USDT markets from stored ticker bodies.
SELECT p.request_id, p.cycle_ts, p.symbol, s.coin,
  CASE WHEN json_valid(p.body) AND json_type(p.body) = 'OBJECT' AND json_type(p.body, '$.last') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(json_extract(p.body, '$.last') AS DOUBLE) END AS last
FROM exchange_payloads p JOIN market_symbols s ON p.symbol = s.symbol
WHERE s.symbol LIKE '%/USDT'
