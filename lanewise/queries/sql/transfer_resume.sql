-- uses: select_files
WITH files_then AS (
    SELECT dir_path, file_name, size_bytes AS ledger_bytes
    FROM storage_files WHERE listed_at < TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY dir_path, file_name ORDER BY modified_at DESC NULLS LAST, size_bytes DESC NULLS LAST
    ) = 1
), ledger AS (
    SELECT manifest_name, sample_id, dir_path, file_name, ledger_bytes, true AS is_recorded
    FROM select_files JOIN manifest_files USING (manifest_name) JOIN files_then USING (dir_path, file_name)
    WHERE saved_at < TIMESTAMP '2025-07-01'
)
SELECT manifest_name, sample_id, dir_path, file_name, if(is_recorded, 'resized', 'new') AS reason, size_bytes,
       ledger_bytes
FROM select_files LEFT JOIN ledger USING (manifest_name, sample_id, dir_path, file_name)
WHERE is_recorded IS NULL OR size_bytes IS DISTINCT FROM ledger_bytes
