-- Clock time, ISO-8601 text and epoch seconds of every order time (UTC).
SELECT account_id, seq,
  strftime(ts, '%H:%M:%S') AS time_hms,
  strftime(ts, '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
    || '+00:00' AS ts_iso,
  epoch_us(ts) / 1e6 AS epoch_seconds
FROM trade_orders
