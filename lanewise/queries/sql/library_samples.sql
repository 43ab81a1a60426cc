-- Each library with each samples row that it holds.
SELECT l.library_idx, 'prepared' AS route, s.sample_idx, s.delivery_name
FROM libraries l JOIN samples s USING (library_idx) WHERE l.is_pure = 0 AND s.sample_qc_idx IS NOT NULL
UNION
SELECT l.library_idx, 'ready_made', s.sample_idx, s.delivery_name
FROM libraries l JOIN samples s USING (sample_idx) WHERE l.is_pure = 1
