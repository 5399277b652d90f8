-- Current daily bars from 2018-01-01, raw fields as delivered.
SELECT symbol, CAST(ts AS DATE) AS date,
       arg_max_null(open, received_at) AS open,
       arg_max_null(high, received_at) AS high,
       arg_max_null(low, received_at) AS low,
       arg_max_null(close, received_at) AS close,
       arg_max_null(volume, received_at) AS volume
FROM bars
WHERE interval = '1d' AND ts >= TIMESTAMP '2018-01-01'
GROUP BY symbol, ts
