-- uses: merge_members, sequenced_facts
WITH merged AS (
    SELECT *, row_number() OVER (PARTITION BY merged_idx, library_idx, seq_idx) = 1 AS is_first
    FROM merge_members JOIN sequenced_facts ON analysis_group_idx = member_idx
)
SELECT merged_idx, library_idx, count(DISTINCT member_idx) AS n_members, count(DISTINCT seq_idx) AS n_results,
       (sum(totalbases) FILTER (is_first))::BIGINT AS totalbases,
       (sum(totalreads) FILTER (is_first))::BIGINT AS totalreads
FROM merged GROUP BY merged_idx, library_idx
