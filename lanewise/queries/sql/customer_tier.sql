WITH classes AS (
    SELECT DISTINCT analysis_group_idx, contact.customer_class AS class
    FROM (SELECT analysis_group_idx, unnest(contacts) AS contact FROM analysis_groups)
    WHERE contact.relation_customer = '고객'
)
SELECT analysis_group_idx, project_idx, string_agg(class, ',' ORDER BY class) AS class_list,
       CASE WHEN regexp_matches(class_list, '[Ss]') THEN 'S'
            WHEN regexp_matches(class_list, '[Aa]') THEN 'A'
            WHEN regexp_matches(class_list, '[Bb]') THEN 'B'
            WHEN regexp_matches(class_list, '[Cc]') THEN 'C'
            WHEN regexp_matches(class_list, '[Dd]') THEN 'D'
            WHEN contains(class_list, '없음') THEN '없음'
            ELSE 'unknown' END AS customer_class
FROM analysis_groups LEFT JOIN classes USING (analysis_group_idx)
WHERE service_idx IS NOT NULL AND project_idx IS NOT NULL
GROUP BY analysis_group_idx, project_idx
