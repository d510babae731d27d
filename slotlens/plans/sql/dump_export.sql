-- Each stored row as the INSERT statement that restores it.
SELECT id, 'INSERT INTO `slot_monitor` (`id`, `ds`, `pid`, `adzone_name`, `request_pv`, `active_ratio`, `effect_pv`, `click_cnt`, `est_revenue`, `create_time`) VALUES ('
  || id || ', '
  || array_to_string([coalesce('''' || replace(replace(replace(replace(v, '\', '\\'), '''', '\'''), chr(10), '\n'), chr(13), '\r') || '''', 'NULL')
                      FOR v IN [ds, pid, adzone_name, request_pv, active_ratio, effect_pv, click_cnt, est_revenue]], ', ')
  || ', ' || create_time || ');' AS line
FROM slot_metrics
