-- Stored measure texts that are present but unreadable, per row and column.
WITH u AS (
  SELECT id, 'request_pv' AS column_name, request_pv AS value, 0 AS pct FROM slot_metrics
  UNION ALL SELECT id, 'active_ratio', active_ratio, 1 FROM slot_metrics
  UNION ALL SELECT id, 'effect_pv', effect_pv, 0 FROM slot_metrics
  UNION ALL SELECT id, 'click_cnt', click_cnt, 0 FROM slot_metrics
  UNION ALL SELECT id, 'est_revenue', est_revenue, 0 FROM slot_metrics)
SELECT id, column_name, value FROM u
WHERE value IS NOT NULL AND (
  (pct = 0 AND NOT regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) OR
  (pct = 1 AND NOT (contains(value, '%') AND regexp_full_match(replace(value, '%', ''), '[0-9]+\.?[0-9]*|\.[0-9]+'))))
