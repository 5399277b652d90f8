-- Each catalogued series as known on each Monday: only vintages published by then.
WITH grid AS (
  SELECT c.series_code, c.panel_name AS name,
         CAST(unnest(generate_series(DATE '2017-01-02', DATE '2025-12-29', INTERVAL 7 DAY)) AS DATE) AS week
  FROM macro_catalog c
), obs AS (
  SELECT series_code, obs_date, vintage, value FROM macro_observations
  WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT g.name, g.week,
       (SELECT arg_max(o.value, (o.obs_date, o.vintage)) FROM obs o
         WHERE o.series_code = g.series_code AND o.vintage <= g.week) AS value,
       (SELECT max(o.obs_date) FROM obs o
         WHERE o.series_code = g.series_code AND o.vintage <= g.week) AS obs_date
FROM grid g
