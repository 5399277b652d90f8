-- Weekly (Tuesday..Monday, labelled Monday) adjusted close of the latest bar with one.
WITH cur AS (
  SELECT symbol, ts,
         arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, received_at) AS adj_close
  FROM bars WHERE ts >= TIMESTAMP '2018-01-01' GROUP BY symbol, ts
), wk AS (
  SELECT symbol, CAST(ts AS DATE) + CAST((8 - isodow(ts)) % 7 AS INTEGER) AS week, ts, adj_close FROM cur
), agg AS (
  SELECT symbol, week, arg_max(adj_close, ts) FILTER (WHERE adj_close IS NOT NULL) AS close
  FROM wk GROUP BY symbol, week
), rng AS (
  SELECT symbol, min(week) AS lo, max(week) AS hi FROM agg GROUP BY symbol
), grid AS (
  SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM rng
)
SELECT g.symbol, g.week, a.close FROM grid g LEFT JOIN agg a USING (symbol, week)
