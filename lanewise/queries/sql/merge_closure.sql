-- uses: merge_members
WITH RECURSIVE reached (merged_idx, member_idx, depth) USING KEY (merged_idx, member_idx) AS (
    SELECT DISTINCT merged_idx, merged_idx, 0 FROM merge_members
    UNION ALL
    SELECT DISTINCT r.merged_idx, m.member_idx, r.depth + 1
    FROM reached r JOIN merge_members m ON m.merged_idx = r.member_idx
    ANTI JOIN recurring.reached seen ON seen.merged_idx = r.merged_idx AND seen.member_idx = m.member_idx
)
SELECT *, member_idx IN (SELECT analysis_group_idx FROM analysis_groups) AS is_known,
       member_idx NOT IN (SELECT m.merged_idx FROM merge_members m WHERE m.merged_idx != m.member_idx) AS is_leaf
FROM reached WHERE depth > 0
