-- Search interest per security spread onto every Monday from its first to its last month.
WITH t AS (
  SELECT export_id, security_id, line_no, regexp_replace(line, '\s+$', '') AS text FROM search_exports
), d AS (
  SELECT export_id, security_id, line_no, split_part(text, ',', 1) AS m,
         substr(text, strpos(text, ',') + 1) AS v
  FROM t WHERE line_no > 3 AND strpos(text, ',') > 0
), months AS (
  SELECT security_id, CAST(m || '-01' AS DATE) AS month,
         arg_max_null(TRY_CAST(v AS BIGINT), (export_id, line_no)) AS gt_interest
  FROM d WHERE regexp_matches(m, '^[0-9]{4}-(0[1-9]|1[0-2])$') GROUP BY security_id, m
), rng AS (
  SELECT security_id, min(month) + CAST((8 - isodow(min(month))) % 7 AS INTEGER) AS lo,
         max(month) + CAST((8 - isodow(max(month))) % 7 AS INTEGER) AS hi
  FROM months GROUP BY security_id
), grid AS (
  SELECT security_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM rng
)
SELECT g.security_id, g.week,
       (SELECT arg_max_null(m.gt_interest, m.month) FROM months m
         WHERE m.security_id = g.security_id AND m.month <= g.week) AS gt_interest
FROM grid g
