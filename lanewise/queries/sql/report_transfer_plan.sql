-- uses: library_summary, report_lines, run_facts
WITH paths AS (
    SELECT DISTINCT analysis_group_idx, library_idx, library_name, rawdata_path
    FROM library_summary
    SEMI JOIN report_lines USING (analysis_group_idx, library_idx)
    JOIN run_facts USING (analysis_group_idx, library_idx)
    WHERE qc_result = '합격' AND library_name NOT IN ('', '..') AND NOT contains(library_name, '/')
      AND rawdata_path IS NOT NULL
)
SELECT analysis_group_idx, library_idx,
       row_number() OVER (PARTITION BY analysis_group_idx, library_idx ORDER BY rawdata_path)::INTEGER AS copy_no,
       'analyst@store.example:' || rawdata_path || '/' || library_name || '*.gz' AS source,
       './' || library_name AS destination
FROM paths
