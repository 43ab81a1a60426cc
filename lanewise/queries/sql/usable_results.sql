SELECT DISTINCT seq_idx, run_group_idx, entry.rawdata_path_idx AS rawdata_path_idx, entry.server_ip AS server_ip,
       entry.rawdata_path AS rawdata_path, run_idx, lane, read_mode, flow_cell_id, totalbases
FROM (SELECT seq_idx, run_idx, totalbases, unnest(rawdata) AS entry FROM seq_results)
JOIN runs USING (run_idx) JOIN run_run_group USING (run_idx) JOIN run_groups USING (run_group_idx)
WHERE is_use = 1 AND status != '실패' AND entry.is_final = 1 AND entry.rawdata_path_idx IS NOT NULL
