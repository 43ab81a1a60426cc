-- uses: named_records, manifest_locations
WITH blocks AS (
    SELECT manifest_name, sample_id, row_number() OVER (PARTITION BY manifest_name ORDER BY row_no)::INTEGER AS block_no
    FROM named_records
)
SELECT manifest_name, block_no, 1 AS step_no, sample_id, 'directory' AS action, NULL AS source,
       './' || sample_id AS destination
FROM blocks
UNION ALL
SELECT manifest_name, block_no, 1 + row_number() OVER (PARTITION BY manifest_name, block_no ORDER BY row_no,
       pos)::INTEGER,
       sample_id, 'copy', 'analyst@store.example:' || dir_path || '/' || sample_id || '*.gz', './' || sample_id
FROM blocks JOIN manifest_locations USING (manifest_name, sample_id)
