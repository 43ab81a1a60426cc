-- uses: library_samples
WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT DISTINCT a.library_idx, b.library_idx AS other_idx
    FROM library_samples a JOIN library_samples b USING (sample_idx)
), relatives AS (
    FROM neighbours
    UNION
    SELECT r.library_idx, n.other_idx FROM relatives r JOIN neighbours n ON n.library_idx = r.other_idx
)
SELECT r.library_idx, min(other_idx) AS family_idx, count(DISTINCT other_idx) AS n_libraries,
       count(DISTINCT sample_idx) AS n_samples
FROM relatives r JOIN library_samples s ON s.library_idx = r.other_idx GROUP BY r.library_idx
