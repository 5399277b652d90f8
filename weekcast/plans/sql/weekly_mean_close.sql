-- Weekly mean of the current adjusted closes, every week from first to last.
WITH cur AS (
  SELECT symbol, ts,
         arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, received_at) AS adj_close
  FROM bars GROUP BY symbol, ts
), agg AS (
  SELECT symbol, CAST(ts AS DATE) + CAST((8 - isodow(ts)) % 7 AS INTEGER) AS week, avg(adj_close) AS close
  FROM cur GROUP BY ALL
), rng AS (
  SELECT symbol, min(week) AS lo, max(week) AS hi FROM agg GROUP BY symbol
), grid AS (
  SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM rng
)
SELECT g.symbol, g.week, a.close FROM grid g LEFT JOIN agg a USING (symbol, week)
