-- Current delivery of every (symbol, ts): the row with the greatest received_at.
SELECT symbol, ts,
       arg_max_null(interval, received_at) AS interval,
       arg_max_null(open, received_at) AS open,
       arg_max_null(high, received_at) AS high,
       arg_max_null(low, received_at) AS low,
       arg_max_null(close, received_at) AS close,
       arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, received_at) AS adj_close,
       arg_max_null(volume, received_at) AS volume,
       arg_max_null(vendor, received_at) AS vendor,
       max(received_at) AS received_at
FROM bars
GROUP BY symbol, ts
