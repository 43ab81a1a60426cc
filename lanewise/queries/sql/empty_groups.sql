-- uses: export_reports
SELECT analysis_group_idx,
       CASE WHEN outcome = 'conflict' THEN 'conflict'
            WHEN g.analysis_group_idx IS NULL THEN 'unknown_group'
            WHEN auto_delivery_group_idx IS NULL THEN 'no_delivery'
            ELSE 'no_lines' END AS reason
FROM export_reports LEFT JOIN analysis_groups g USING (analysis_group_idx) WHERE outcome != 'written'
