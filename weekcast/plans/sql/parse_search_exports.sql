-- Monthly search-interest rows per export; a repeated month keeps its later line.
WITH t AS (
  SELECT export_id, security_id, line_no, regexp_replace(line, '\s+$', '') AS text FROM search_exports
), terms AS (
  SELECT export_id, regexp_extract(text, '^Month,(.*): \(', 1) AS term FROM t WHERE line_no = 3
), d AS (
  SELECT export_id, security_id, line_no, split_part(text, ',', 1) AS m,
         substr(text, strpos(text, ',') + 1) AS v
  FROM t WHERE line_no > 3 AND strpos(text, ',') > 0
), months AS (
  SELECT export_id, arg_max(security_id, line_no) AS security_id, CAST(m || '-01' AS DATE) AS month,
         arg_max_null(TRY_CAST(v AS BIGINT), line_no) AS gt_interest
  FROM d WHERE regexp_matches(m, '^[0-9]{4}-(0[1-9]|1[0-2])$') GROUP BY export_id, m
)
SELECT m.export_id, m.security_id, t.term, m.month, m.gt_interest FROM months m LEFT JOIN terms t USING (export_id)
