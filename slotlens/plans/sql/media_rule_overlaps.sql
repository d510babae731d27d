-- Slot names holding two or more media keywords; rule order decides the partner.
WITH n AS (SELECT DISTINCT adzone_name FROM slot_metrics WHERE adzone_name IS NOT NULL),
m AS (SELECT n.adzone_name, r.keyword, r.rule_pos, strpos(n.adzone_name, r.keyword) AS first_at
      FROM n JOIN media_rules r ON strpos(n.adzone_name, r.keyword) > 0)
SELECT adzone_name, string_agg(keyword, ',' ORDER BY rule_pos) AS matched, arg_min(keyword, rule_pos) AS media,
  arg_min(keyword, first_at) AS leftmost
FROM m GROUP BY adzone_name HAVING count(*) >= 2
