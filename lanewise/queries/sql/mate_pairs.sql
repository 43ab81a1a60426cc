SELECT dir_path, file_name[:-9] AS stem,
       min(modified_at) FILTER (ends_with(file_name, '_1.fq.gz')) AS r1_at,
       min(modified_at) FILTER (ends_with(file_name, '_2.fq.gz')) AS r2_at,
       CASE WHEN r1_at IS NULL THEN 'r2_only' WHEN r2_at IS NULL THEN 'r1_only'
            WHEN abs(epoch_us(r1_at) - epoch_us(r2_at)) <= 3600000000 THEN 'paired' ELSE 'delayed' END AS pairing
FROM storage_files WHERE modified_at IS NOT NULL AND right(file_name, 8) IN ('_1.fq.gz', '_2.fq.gz')
GROUP BY dir_path, stem
