-- Difference of each weekly macro value from the previous row.
WITH wm_lv AS (
  SELECT series_code, obs_date,
         arg_max_null(CASE WHEN isnan(value) THEN NULL ELSE value END, vintage) AS value
  FROM macro_observations WHERE obs_date >= DATE '2018-01-01' GROUP BY ALL
), wm_agg AS (
  SELECT c.panel_name AS name, o.obs_date + CAST((8 - isodow(o.obs_date)) % 7 AS INTEGER) AS week,
         arg_max(o.value, o.obs_date) FILTER (WHERE o.value IS NOT NULL) AS value
  FROM wm_lv o JOIN macro_catalog c USING (series_code) GROUP BY ALL
), wm_rng AS (SELECT name, min(week) lo, max(week) hi FROM wm_agg GROUP BY name),
wm AS (
  SELECT g.name, g.week, a.value
  FROM (SELECT name, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM wm_rng) g
  LEFT JOIN wm_agg a USING (name, week)
)
SELECT name, week, value - lag(value) OVER (PARTITION BY name ORDER BY week) AS value_diff_k FROM wm
