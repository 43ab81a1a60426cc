-- uses: library_sample_names, usable_results
WITH counted AS (
    SELECT a.* FROM analyses a JOIN analysis_groups g USING (analysis_group_idx)
    WHERE g.service_idx IS NOT NULL AND g.project_idx IS NOT NULL
)
SELECT DISTINCT a.analysis_group_idx, n.route, a.library_idx, NULL::BIGINT AS sample_idx, n.delivery_name_array,
       l.starter AS started_by, coalesce(r.library_index.kit, l.kit, l.alias_kit) AS kit, u.*
FROM counted a
JOIN library_sample_names n ON n.library_idx = a.library_idx
JOIN (SELECT *, unnest(started_by) AS starter FROM libraries) l ON l.library_idx = a.library_idx
JOIN usable_results u ON u.run_idx = a.run_idx
JOIN runs r ON r.run_idx = a.run_idx
WHERE a.is_pure = 0
UNION ALL BY NAME
SELECT DISTINCT analysis_group_idx, 'analysis_only' AS route, sample_idx, delivery_name AS delivery_name_array
FROM counted JOIN samples USING (sample_idx) WHERE is_pure = 1
