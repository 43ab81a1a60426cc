-- uses: library_summary, library_sample_names
WITH judged AS (
    SELECT route, customer_class, qc_result, coalesce(nullif(
               translate(trim(species, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
           ), 'unknown') AS species
    FROM library_summary JOIN library_sample_names USING (library_idx)
)
SELECT species, route, customer_class, count(*) AS n_libraries, count(*) FILTER (qc_result = '합격') AS n_passed,
       count(*) FILTER (qc_result = '불합격') AS n_failed, n_passed / nullif(n_passed + n_failed, 0) AS pass_share
FROM judged GROUP BY CUBE (species, route, customer_class) HAVING n_libraries > 0
