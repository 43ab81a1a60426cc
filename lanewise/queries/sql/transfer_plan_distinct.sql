-- uses: named_records, manifest_locations
WITH blocks AS (
    SELECT manifest_name, sample_id,
           row_number() OVER (PARTITION BY manifest_name ORDER BY min(row_no))::INTEGER AS block_no
    FROM named_records GROUP BY manifest_name, sample_id
), paths AS (
    SELECT manifest_name, sample_id, dir_path, min([row_no, pos]) AS place FROM manifest_locations GROUP BY ALL
)
SELECT manifest_name, block_no, 1 AS step_no, sample_id, 'directory' AS action, NULL AS source,
       './' || sample_id AS destination
FROM blocks
UNION ALL
SELECT manifest_name, block_no, 1 + row_number() OVER (PARTITION BY manifest_name, block_no ORDER BY place)::INTEGER,
       sample_id, 'copy', 'analyst@store.example:' || dir_path || '/' || sample_id || '*', './' || sample_id
FROM blocks JOIN paths USING (manifest_name, sample_id)
