-- Weekly close one row earlier.
WITH wc_cur AS (
  SELECT symbol, ts,
         arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, received_at) AS adj_close
  FROM bars WHERE ts >= TIMESTAMP '2018-01-01' GROUP BY symbol, ts
), wc_agg AS (
  SELECT symbol, CAST(ts AS DATE) + CAST((8 - isodow(ts)) % 7 AS INTEGER) AS week,
         arg_max(adj_close, ts) FILTER (WHERE adj_close IS NOT NULL) AS close
  FROM wc_cur GROUP BY ALL
), wc_rng AS (
  SELECT symbol, min(week) AS lo, max(week) AS hi FROM wc_agg GROUP BY symbol
), wc AS (
  SELECT g.symbol, g.week, a.close
  FROM (SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM wc_rng) g
  LEFT JOIN wc_agg a USING (symbol, week)
)
SELECT symbol, week, lag(close, 1) OVER (PARTITION BY symbol ORDER BY week) AS close_lag_k FROM wc
