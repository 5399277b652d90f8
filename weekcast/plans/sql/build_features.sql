-- Feature rows per asset: returns, 52-row beta, residual alpha, target and configured features, complete rows.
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
mi_cur AS (
  SELECT symbol, ts,
         arg_max_null(open, received_at) AS open, arg_max_null(high, received_at) AS high,
         arg_max_null(low, received_at) AS low, arg_max_null(close, received_at) AS close,
         arg_max_null(volume, received_at) AS volume
  FROM bars WHERE ts >= TIMESTAMP '2018-01-01' GROUP BY symbol, ts
), mi_agg AS (
  SELECT symbol, CAST(ts AS DATE) + CAST((12 - isodow(ts)) % 7 AS INTEGER) AS week,
         arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close, sum(volume) AS volume
  FROM mi_cur GROUP BY ALL
), mi_rng AS (SELECT symbol, min(week) AS lo, max(week) AS hi FROM mi_agg GROUP BY symbol),
mi_wb AS (
  SELECT g.symbol, g.week, a.open, a.high, a.low, a.close, CAST(coalesce(a.volume, 0) AS BIGINT) AS volume
  FROM (SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM mi_rng) g
  LEFT JOIN mi_agg a USING (symbol, week)
), mi_ff AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY week
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fclose
  FROM mi_wb
), mi_r AS (
  SELECT *,
         volume / nullif(lag(volume) OVER (PARTITION BY symbol ORDER BY week), 0) - 1 AS vol_norm,
         fclose / nullif(lag(fclose) OVER (PARTITION BY symbol ORDER BY week), 0) - 1 AS ret
  FROM mi_ff
), micro AS (
  SELECT symbol, week, open, high, low, close, volume, high - low AS hl_range, vol_norm,
         (close - open) / nullif(volume, 0) AS price_impact,
         CASE WHEN count(ret) OVER w4 = 4 THEN stddev_samp(ret) OVER w4 END AS volatility
  FROM mi_r
  WINDOW w4 AS (PARTITION BY symbol ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
),
gw_t AS (
  SELECT export_id, security_id, line_no, regexp_replace(line, '\s+$', '') AS text FROM search_exports
), gw_d AS (
  SELECT export_id, security_id, line_no, split_part(text, ',', 1) AS m,
         substr(text, strpos(text, ',') + 1) AS v
  FROM gw_t WHERE line_no > 3 AND strpos(text, ',') > 0
), gw_m AS (
  SELECT security_id, CAST(m || '-01' AS DATE) AS month,
         arg_max_null(TRY_CAST(v AS BIGINT), (export_id, line_no)) AS gt_interest
  FROM gw_d WHERE regexp_matches(m, '^[0-9]{4}-(0[1-9]|1[0-2])$') GROUP BY security_id, m
), gw_s AS (
  SELECT security_id, month, gt_interest,
         month + CAST((8 - isodow(month)) % 7 AS INTEGER) AS lo,
         lead(month) OVER (PARTITION BY security_id ORDER BY month) AS nxt
  FROM gw_m
), gw AS (
  SELECT security_id, CAST(unnest(generate_series(lo,
           CASE WHEN nxt IS NULL THEN lo ELSE nxt + CAST((8 - isodow(nxt)) % 7 AS INTEGER) - 7 END,
           INTERVAL 7 DAY)) AS DATE) AS week, gt_interest
  FROM gw_s
  WHERE lo <= CASE WHEN nxt IS NULL THEN lo ELSE nxt + CAST((8 - isodow(nxt)) % 7 AS INTEGER) - 7 END
),
assets AS (
  SELECT security_id, symbol, benchmark_symbol FROM securities WHERE benchmark_symbol IS NOT NULL
),
mw AS (
  SELECT week,
         max(value) FILTER (WHERE name = 'treasury_10y') AS treasury_10y,
         max(value) FILTER (WHERE name = 'treasury_2y') AS treasury_2y,
         max(value) FILTER (WHERE name = 'vol_index') AS vol_index,
         max(value) FILTER (WHERE name = 'policy_rate') AS policy_rate,
         max(value) FILTER (WHERE name = 'cpi') AS cpi
  FROM (
    SELECT name, week, value FROM wm WHERE name IN ('treasury_10y', 'treasury_2y', 'vol_index')
    UNION ALL
    SELECT name, week, last_value(value IGNORE NULLS) OVER (PARTITION BY name ORDER BY week
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) FROM wm WHERE name IN ('policy_rate', 'cpi')
  ) GROUP BY week
),
src_price AS (SELECT a.security_id, w.week, w.close AS price FROM wc w JOIN assets a ON w.symbol = a.symbol),
src_bench AS (SELECT a.security_id, w.week, w.close AS bench FROM wc w JOIN assets a ON w.symbol = a.benchmark_symbol),
src_gt AS (SELECT g.security_id, g.week, g.gt_interest FROM gw g JOIN assets a USING (security_id)),
src_mi AS (
  SELECT a.security_id, m.week + 3 AS week, m.open AS m_open, m.high AS m_high, m.low AS m_low, m.close AS m_close,
         m.volume AS m_volume, m.hl_range, m.vol_norm, m.price_impact, m.volatility
  FROM micro m JOIN assets a ON m.symbol = a.symbol
), own_keys AS (
  SELECT security_id, week FROM src_price UNION SELECT security_id, week FROM src_bench
  UNION SELECT security_id, week FROM src_gt UNION SELECT security_id, week FROM src_mi
), aligned AS (
  SELECT k.security_id, a.symbol, k.week, p.price, b.bench, mw.treasury_10y, mw.treasury_2y, mw.vol_index,
         mw.policy_rate, mw.cpi, g.gt_interest, m.m_open, m.m_high, m.m_low, m.m_close, m.m_volume, m.hl_range,
         m.vol_norm, m.price_impact, m.volatility
  FROM own_keys k JOIN assets a USING (security_id)
  LEFT JOIN src_price p USING (security_id, week) LEFT JOIN src_bench b USING (security_id, week)
  LEFT JOIN src_gt g USING (security_id, week) LEFT JOIN src_mi m USING (security_id, week)
  LEFT JOIN mw USING (week)
), panel AS (
  SELECT * FROM aligned
  WHERE price IS NOT NULL AND bench IS NOT NULL AND treasury_10y IS NOT NULL AND treasury_2y IS NOT NULL
    AND vol_index IS NOT NULL AND policy_rate IS NOT NULL AND cpi IS NOT NULL AND gt_interest IS NOT NULL
    AND m_open IS NOT NULL AND m_high IS NOT NULL AND m_low IS NOT NULL AND m_close IS NOT NULL
    AND m_volume IS NOT NULL AND hl_range IS NOT NULL AND vol_norm IS NOT NULL AND price_impact IS NOT NULL
    AND volatility IS NOT NULL
),
f1 AS (
  SELECT *, price / nullif(lag(price) OVER w, 0) - 1 AS asset_ret,
         bench / nullif(lag(bench) OVER w, 0) - 1 AS bench_ret
  FROM panel WINDOW w AS (PARTITION BY security_id ORDER BY week)
), f2 AS (
  SELECT *, CASE WHEN count(asset_ret * bench_ret) OVER w52 = 52
                 THEN covar_samp(asset_ret, bench_ret) OVER w52 / nullif(var_samp(bench_ret) OVER w52, 0) END AS beta_roll
  FROM f1 WINDOW w52 AS (PARTITION BY security_id ORDER BY week ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
), f3 AS (
  SELECT *, asset_ret - beta_roll * bench_ret AS alpha FROM f2
), f4 AS (
  SELECT *, lead(alpha) OVER w AS alpha_fwd_1,
    CAST(gt_interest AS DOUBLE) - lag(gt_interest) OVER w AS gt_interest_diff_1,
    CASE WHEN count(gt_interest) OVER w4 = 4 THEN avg(gt_interest) OVER w4 END AS gt_interest_rm_4,
    CASE WHEN count(gt_interest) OVER w16 = 16 THEN (gt_interest - avg(gt_interest) OVER w16)
         / nullif(stddev_samp(gt_interest) OVER w16, 0) END AS gt_interest_z_16,
    price / nullif(lag(price, 4) OVER w, 0) - 1 AS price_mom_4,
    bench / nullif(lag(bench, 4) OVER w, 0) - 1 AS bench_mom_4,
    vol_index - lag(vol_index) OVER w AS vol_index_diff_1,
    CASE WHEN count(vol_index) OVER w4 = 4 THEN avg(vol_index) OVER w4 END AS vol_index_rm_4,
    CASE WHEN abs(cpi / nullif(lag(cpi) OVER w, 0) - 1) > 1e-8 THEN cpi / nullif(lag(cpi) OVER w, 0) - 1 END AS cpi_chg,
    CASE WHEN abs(policy_rate / nullif(lag(policy_rate) OVER w, 0) - 1) > 1e-8
         THEN policy_rate / nullif(lag(policy_rate) OVER w, 0) - 1 END AS policy_rate_chg,
    treasury_10y - lag(treasury_10y) OVER w AS treasury_10y_diff_1,
    treasury_2y - lag(treasury_2y) OVER w AS treasury_2y_diff_1,
    lag(alpha, 1) OVER w AS alpha_lag1, lag(alpha, 2) OVER w AS alpha_lag2,
    lag(alpha, 4) OVER w AS alpha_lag4, lag(alpha, 8) OVER w AS alpha_lag8,
    CASE WHEN count(alpha) OVER w4 = 4 THEN avg(alpha) OVER w4 END AS alpha_ma4,
    CASE WHEN count(alpha) OVER w12 = 12 THEN avg(alpha) OVER w12 END AS alpha_ma12,
    hl_range - lag(hl_range) OVER w AS hl_range_diff_1,
    CASE WHEN count(hl_range) OVER w4 = 4 THEN avg(hl_range) OVER w4 END AS hl_range_rm_4,
    CASE WHEN count(hl_range) OVER w8 = 8 THEN (hl_range - avg(hl_range) OVER w8)
         / nullif(stddev_samp(hl_range) OVER w8, 0) END AS hl_range_z_8,
    vol_norm - lag(vol_norm) OVER w AS vol_norm_diff_1,
    CASE WHEN count(vol_norm) OVER w4 = 4 THEN avg(vol_norm) OVER w4 END AS vol_norm_rm_4,
    CASE WHEN count(vol_norm) OVER w8 = 8 THEN (vol_norm - avg(vol_norm) OVER w8)
         / nullif(stddev_samp(vol_norm) OVER w8, 0) END AS vol_norm_z_8,
    vol_norm / nullif(lag(vol_norm, 4) OVER w, 0) - 1 AS vol_norm_mom_4,
    price_impact - lag(price_impact) OVER w AS price_impact_diff_1,
    CASE WHEN count(price_impact) OVER w4 = 4 THEN avg(price_impact) OVER w4 END AS price_impact_rm_4,
    CASE WHEN count(price_impact) OVER w8 = 8 THEN (price_impact - avg(price_impact) OVER w8)
         / nullif(stddev_samp(price_impact) OVER w8, 0) END AS price_impact_z_8,
    volatility - lag(volatility) OVER w AS volatility_diff_1,
    CASE WHEN count(volatility) OVER w4 = 4 THEN avg(volatility) OVER w4 END AS volatility_rm_4,
    CASE WHEN count(volatility) OVER w8 = 8 THEN (volatility - avg(volatility) OVER w8)
         / nullif(stddev_samp(volatility) OVER w8, 0) END AS volatility_z_8
  FROM f3
  WINDOW w AS (PARTITION BY security_id ORDER BY week),
         w4 AS (PARTITION BY security_id ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
         w8 AS (PARTITION BY security_id ORDER BY week ROWS BETWEEN 7 PRECEDING AND CURRENT ROW),
         w12 AS (PARTITION BY security_id ORDER BY week ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
         w16 AS (PARTITION BY security_id ORDER BY week ROWS BETWEEN 15 PRECEDING AND CURRENT ROW)
), before_drop AS (
  SELECT security_id, week, price, bench, asset_ret, bench_ret, beta_roll, alpha, alpha_fwd_1,
         gt_interest_diff_1, gt_interest_rm_4, gt_interest_z_16, price_mom_4, bench_mom_4,
         vol_index_diff_1, vol_index_rm_4,
         last_value(cpi_chg IGNORE NULLS) OVER wr AS cpi_latest_pct_change,
         last_value(policy_rate_chg IGNORE NULLS) OVER wr AS policy_rate_latest_pct_change,
         treasury_10y_diff_1, treasury_2y_diff_1, alpha_lag1, alpha_lag2, alpha_lag4, alpha_lag8,
         alpha_ma4, alpha_ma12, hl_range_diff_1, hl_range_rm_4, hl_range_z_8, vol_norm_diff_1,
         vol_norm_rm_4, vol_norm_z_8, vol_norm_mom_4, price_impact_diff_1, price_impact_rm_4,
         price_impact_z_8, volatility_diff_1, volatility_rm_4, volatility_z_8
  FROM f4 WINDOW wr AS (PARTITION BY security_id ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), features AS (
  SELECT * FROM before_drop WHERE COLUMNS(*) IS NOT NULL
)
SELECT * FROM features
