-- Weekly macro series with gaps filled by the last earlier non-null value.
WITH lv AS (
  SELECT series_code, obs_date,
         arg_max_null(CASE WHEN isnan(value) THEN NULL ELSE value END, vintage) AS value
  FROM macro_observations WHERE obs_date >= DATE '2018-01-01' GROUP BY ALL
), named AS (
  SELECT c.panel_name AS name, lv.obs_date, lv.value
  FROM lv JOIN macro_catalog c USING (series_code)
), agg AS (
  SELECT name, obs_date + CAST((8 - isodow(obs_date)) % 7 AS INTEGER) AS week,
         arg_max(value, obs_date) FILTER (WHERE value IS NOT NULL) AS value
  FROM named GROUP BY ALL
), rng AS (SELECT name, min(week) lo, max(week) hi FROM agg GROUP BY name),
grid AS (SELECT name, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM rng),
wk AS (SELECT g.name, g.week, a.value FROM grid g LEFT JOIN agg a USING (name, week))
SELECT name, week, last_value(value IGNORE NULLS) OVER (PARTITION BY name ORDER BY week
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM wk
