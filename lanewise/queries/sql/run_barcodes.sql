-- Each run's entered and registered barcodes, cleaned.
WITH cleaned AS (
    SELECT *, [translate(trim(coalesce(b, ''), ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               FOR b IN [used_i7_sequence, used_i5_sequence, library_index.i7_sequence,
                         library_index.i5_sequence]] AS codes
    FROM runs
)
SELECT run_idx, lane, codes[1] AS i7, codes[2] AS i5, codes[3] AS index_i7, codes[4] AS index_i5,
       library_index.i7_sequence IS NOT NULL AS is_registered
FROM cleaned
