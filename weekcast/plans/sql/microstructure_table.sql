-- Weekly bars plus range, volume change, price impact and 4-row realised volatility.
WITH cur AS (
  SELECT symbol, ts,
         arg_max_null(open, received_at) AS open, arg_max_null(high, received_at) AS high,
         arg_max_null(low, received_at) AS low, arg_max_null(close, received_at) AS close,
         arg_max_null(volume, received_at) AS volume
  FROM bars WHERE ts >= TIMESTAMP '2018-01-01' GROUP BY symbol, ts
), agg AS (
  SELECT symbol, CAST(ts AS DATE) + CAST((12 - isodow(ts)) % 7 AS INTEGER) AS week,
         arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close, sum(volume) AS volume
  FROM cur GROUP BY ALL
), rng AS (
  SELECT symbol, min(week) AS lo, max(week) AS hi FROM agg GROUP BY symbol
), grid AS (
  SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM rng
), wb AS (
  SELECT g.symbol, g.week, a.open, a.high, a.low, a.close, CAST(coalesce(a.volume, 0) AS BIGINT) AS volume
  FROM grid g LEFT JOIN agg a USING (symbol, week)
), ff AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY week
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fclose
  FROM wb
), r AS (
  SELECT *,
         volume / nullif(lag(volume) OVER (PARTITION BY symbol ORDER BY week), 0) - 1 AS vol_norm,
         fclose / nullif(lag(fclose) OVER (PARTITION BY symbol ORDER BY week), 0) - 1 AS ret
  FROM ff
)
SELECT symbol, week, open, high, low, close, volume, high - low AS hl_range, vol_norm,
       (close - open) / nullif(volume, 0) AS price_impact,
       CASE WHEN count(ret) OVER w4 = 4 THEN stddev_samp(ret) OVER w4 END AS volatility
FROM r
WINDOW w4 AS (PARTITION BY symbol ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
