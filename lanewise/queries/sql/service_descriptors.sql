WITH stated AS (
    SELECT analysis_group_idx, service_idx,
           [d.value_text FOR d IN descriptors IF d.domain_name = 'Species'] AS kinds,
           [d.value_text FOR d IN descriptors IF d.domain_name = 'Service_output'] AS amounts,
           coalesce(len(kinds) > 1 OR len(amounts) > 1, false) AS is_conflict
    FROM analysis_groups WHERE service_idx IS NOT NULL
)
SELECT analysis_group_idx, service_idx, if(is_conflict, NULL, kinds[1]) AS species,
       if(is_conflict, NULL, amounts[1]) AS service_output, is_conflict
FROM stated
