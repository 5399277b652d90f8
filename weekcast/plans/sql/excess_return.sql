-- Next-week return of each asset, of its benchmark, and their difference.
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
),
assets AS (
  SELECT security_id, symbol, benchmark_symbol FROM securities WHERE benchmark_symbol IS NOT NULL
),
wret AS (
  SELECT symbol, week, close,
         last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY week
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM wc
), wr AS (
  SELECT symbol, week, close, f, f / nullif(lag(f) OVER (PARTITION BY symbol ORDER BY week), 0) - 1 AS ret FROM wret
),
fr AS (
  SELECT symbol, week, lead(f, 1) OVER (PARTITION BY symbol ORDER BY week) / nullif(f, 0) - 1 AS r FROM wr
)
SELECT a.security_id, p.week, p.r AS asset_ret_fwd_1, b.r AS bench_ret_fwd_1, p.r - b.r AS excess_ret_fwd_1
FROM assets a JOIN fr p ON p.symbol = a.symbol
LEFT JOIN fr b ON b.symbol = a.benchmark_symbol AND b.week = p.week
