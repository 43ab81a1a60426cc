-- uses: results, apportion_bases
WITH checked AS (
    SELECT seq_idx, unnest([
        if(totalbases IS NULL OR totalbases = 0, 'no_bases', NULL),
        if(readlength_1 IS NULL OR readlength_2 IS NULL OR readlength_1 = -readlength_2, 'no_lengths', NULL),
        if(q30_more_bases_r1 + q20_more_bases_r1 IS NULL
           OR (q30_more_bases_r2 + q20_more_bases_r2 IS NULL AND readlength_2 > 0), 'no_quality', NULL),
        if(totalbases < 0 OR totalreads < 0 OR n_count < 0 OR q30_more_bases_r1 < 0 OR q30_more_bases_r2 < 0
           OR q20_more_bases_r1 < 0 OR q20_more_bases_r2 < 0, 'negative', NULL),
        if(q30_more_bases_r1 > q20_more_bases_r1 OR q30_more_bases_r2 > q20_more_bases_r2, 'q30_over_q20', NULL),
        if(greatest(q30_more_bases_r1, q20_more_bases_r1) > totalbases_1
           OR greatest(q30_more_bases_r2, q20_more_bases_r2) > totalbases_2, 'over_bases', NULL)
    ]) AS fault
    FROM results JOIN apportion_bases USING (seq_idx)
)
SELECT * FROM checked WHERE fault IS NOT NULL
