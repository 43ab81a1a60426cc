-- uses: run_barcodes
WITH pooled AS (
    SELECT DISTINCT run_group_idx, lane, run_idx, i7, i5 FROM run_barcodes JOIN run_run_group USING (run_idx)
    WHERE i7 != ''
), pairs AS (
    SELECT run_group_idx, a.run_idx AS run_a, b.run_idx AS run_b, lane,
           (hamming('.' || left(a.i7, length(b.i7)), '.' || left(b.i7, length(a.i7)))
            + hamming('.' || left(a.i5, length(b.i5)), '.' || left(b.i5, length(a.i5))))::INTEGER AS distance
    FROM pooled a JOIN pooled b USING (run_group_idx, lane) WHERE a.run_idx < b.run_idx
)
SELECT * FROM pairs WHERE distance <= 2
