-- Media partner and keyword count of each distinct slot name.
SELECT n.adzone_name,
  CASE WHEN n.adzone_name IS NULL THEN '未知'
       ELSE coalesce((SELECT r.keyword FROM media_rules r WHERE strpos(n.adzone_name, r.keyword) > 0
                      ORDER BY r.rule_pos LIMIT 1), '其他') END AS media,
  CAST(coalesce((SELECT count(*) FROM media_rules r WHERE strpos(n.adzone_name, r.keyword) > 0), 0) AS INTEGER) AS n_keywords
FROM (SELECT DISTINCT adzone_name FROM slot_metrics) n
