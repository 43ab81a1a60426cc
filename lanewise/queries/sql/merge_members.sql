-- Each merged job with each distinct id that it lists.
SELECT DISTINCT analysis_group_idx AS merged_idx, try_cast(token AS BIGINT) AS member_idx
FROM (SELECT analysis_group_idx, unnest(string_split(merge_analysis_group_indexes, ',')) AS token FROM analysis_groups)
WHERE regexp_full_match(token, ' *[0-9]{1,18} *')
