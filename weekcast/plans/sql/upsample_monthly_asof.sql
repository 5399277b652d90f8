-- Every Monday from a monthly series' first to its last observation takes the latest row at or before it.
WITH lv AS (
  SELECT o.series_code, o.obs_date,
         arg_max_null(CASE WHEN isnan(o.value) THEN NULL ELSE o.value END, o.vintage) AS value
  FROM macro_observations o JOIN macro_catalog c ON o.series_code = c.series_code AND c.frequency = 'M'
  GROUP BY ALL
), rng AS (
  SELECT series_code, min(obs_date) + CAST((8 - isodow(min(obs_date))) % 7 AS INTEGER) AS lo,
         max(obs_date) + CAST((8 - isodow(max(obs_date))) % 7 AS INTEGER) AS hi
  FROM lv GROUP BY series_code
), grid AS (
  SELECT series_code, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM rng
)
SELECT g.series_code, g.week,
       (SELECT arg_max_null(l.value, l.obs_date) FROM lv l
         WHERE l.series_code = g.series_code AND l.obs_date <= g.week) AS value
FROM grid g
