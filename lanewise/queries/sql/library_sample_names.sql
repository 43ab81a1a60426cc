-- uses: library_samples
WITH placed AS (SELECT library_idx, delivery_name, min(sample_idx) AS place FROM library_samples GROUP BY ALL)
SELECT *
FROM (SELECT library_idx, route, count(DISTINCT sample_idx) AS n_samples FROM library_samples GROUP BY ALL)
JOIN (
    SELECT library_idx, string_agg(delivery_name, ',' ORDER BY place, delivery_name) AS delivery_name_array
    FROM placed GROUP BY ALL
) USING (library_idx)
