-- uses: sequenced_facts
WITH placed AS (
    SELECT analysis_group_idx, library_idx, min([run_group_idx, lane]) AS place,
           flow_cell_id || ' Lane' || lane || if(regexp_matches(r2_report_path, '[^ ]'), ': R1 R2',
           ': R1 ') AS lane_label
    FROM sequenced_facts GROUP BY ALL
)
SELECT analysis_group_idx, library_idx, string_agg(lane_label, ',' ORDER BY place, lane_label) AS fastqc_array
FROM placed GROUP BY ALL
