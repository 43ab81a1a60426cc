-- uses: run_barcodes
SELECT run_idx,
       CASE WHEN i7 || i5 = '' THEN 'not_entered'
            WHEN i7 = index_i7 AND i5 = translate(reverse(index_i5), 'ATCG', 'TAGC') THEN 'i5_reverse_complement'
            WHEN [i7, i5] = [index_i5, index_i7] THEN 'swapped'
            ELSE 'different' END AS finding
FROM run_barcodes WHERE is_registered AND [i7, i5] != [index_i7, index_i5]
