-- Asset close, benchmark close and three macro series on the union of their weeks.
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
wm_lv AS (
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
),
assets AS (
  SELECT security_id, symbol, benchmark_symbol FROM securities WHERE benchmark_symbol IS NOT NULL
),
span AS (
  SELECT a.security_id, min(w.week) AS lo, max(w.week) AS hi FROM wc w JOIN assets a ON w.symbol = a.symbol
  GROUP BY a.security_id
), mw3 AS (
  SELECT week, max(value) FILTER (WHERE name = 'treasury_10y') AS treasury_10y,
         max(value) FILTER (WHERE name = 'treasury_2y') AS treasury_2y,
         max(value) FILTER (WHERE name = 'vol_index') AS vol_index
  FROM wm WHERE name IN ('treasury_10y', 'treasury_2y', 'vol_index') GROUP BY week
), k AS (
  SELECT security_id, week FROM (SELECT a.security_id, w.week FROM wc w JOIN assets a ON w.symbol = a.symbol
                                 UNION SELECT a.security_id, w.week FROM wc w JOIN assets a ON w.symbol = a.benchmark_symbol
                                 UNION SELECT a.security_id, mw3.week FROM assets a, mw3) u
  JOIN span USING (security_id) WHERE week BETWEEN lo AND hi
)
SELECT k.security_id, k.week, p.close AS price, b.close AS bench, m.treasury_10y, m.treasury_2y, m.vol_index
FROM k JOIN assets a USING (security_id)
LEFT JOIN wc p ON p.symbol = a.symbol AND p.week = k.week
LEFT JOIN wc b ON b.symbol = a.benchmark_symbol AND b.week = k.week
LEFT JOIN mw3 m ON m.week = k.week
