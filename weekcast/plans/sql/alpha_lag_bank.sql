-- Lagged residual alphas and trailing alpha means per asset.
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
paired AS (
  SELECT a.security_id, p.week, p.close AS price, b.close AS bench
  FROM assets a
  JOIN wc p ON p.symbol = a.symbol AND p.close IS NOT NULL
  JOIN wc b ON b.symbol = a.benchmark_symbol AND b.week = p.week AND b.close IS NOT NULL
), ret AS (
  SELECT security_id, week,
         price / nullif(lag(price) OVER w, 0) - 1 AS asset_ret,
         bench / nullif(lag(bench) OVER w, 0) - 1 AS bench_ret
  FROM paired WINDOW w AS (PARTITION BY security_id ORDER BY week)
), cv AS (
  SELECT *,
         CASE WHEN count(asset_ret * bench_ret) OVER w52 = 52 THEN covar_samp(asset_ret, bench_ret) OVER w52 END AS cov_n,
         CASE WHEN count(asset_ret * bench_ret) OVER w52 = 52 THEN var_samp(bench_ret) OVER w52 END AS var_n
  FROM ret WINDOW w52 AS (PARTITION BY security_id ORDER BY week ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
), ra AS (
  SELECT *, cov_n / nullif(var_n, 0) AS beta_roll,
         asset_ret - cov_n / nullif(var_n, 0) * bench_ret AS alpha
  FROM cv
), ra2 AS (
  SELECT *, lead(alpha) OVER (PARTITION BY security_id ORDER BY week) AS alpha_fwd_1 FROM ra
)
SELECT security_id, week,
       lag(alpha, 1) OVER w AS alpha_lag1, lag(alpha, 2) OVER w AS alpha_lag2,
       lag(alpha, 4) OVER w AS alpha_lag4, lag(alpha, 8) OVER w AS alpha_lag8,
       CASE WHEN count(alpha) OVER w4 = 4 THEN avg(alpha) OVER w4 END AS alpha_ma4,
       CASE WHEN count(alpha) OVER w12 = 12 THEN avg(alpha) OVER w12 END AS alpha_ma12
FROM ra2
WINDOW w AS (PARTITION BY security_id ORDER BY week),
       w4 AS (PARTITION BY security_id ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
       w12 AS (PARTITION BY security_id ORDER BY week ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
