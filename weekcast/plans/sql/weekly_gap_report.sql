-- Per symbol: first and last week, weekly rows and rows without a close.
WITH cur AS (
  SELECT symbol, ts,
         arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, received_at) AS adj_close
  FROM bars WHERE ts >= TIMESTAMP '2018-01-01' GROUP BY symbol, ts
), agg AS (
  SELECT symbol, CAST(ts AS DATE) + CAST((8 - isodow(ts)) % 7 AS INTEGER) AS week,
         count(adj_close) AS n
  FROM cur GROUP BY ALL
), rng AS (
  SELECT symbol, min(week) AS first_week, max(week) AS last_week, count(*) AS present,
         count(*) FILTER (WHERE n > 0) AS with_close
  FROM agg GROUP BY symbol
)
SELECT symbol, first_week, last_week,
       CAST((last_week - first_week) / 7 + 1 AS BIGINT) AS weeks,
       CAST((last_week - first_week) / 7 + 1 - with_close AS BIGINT) AS empty_weeks
FROM rng
