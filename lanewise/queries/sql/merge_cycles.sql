-- uses: merge_closure
SELECT there.merged_idx AS analysis_group_idx, least(there.merged_idx, min(there.member_idx)) AS circle_idx,
       count(*) + 1 AS circle_size
FROM merge_closure there
JOIN merge_closure back ON back.merged_idx = there.member_idx AND back.member_idx = there.merged_idx
GROUP BY there.merged_idx
