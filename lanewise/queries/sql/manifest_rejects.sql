-- uses: manifest_headers, manifest_records, manifest_entries
SELECT manifest_name, row_no, pos, 'no_colon' AS reason, sample_id, entry AS entry_text
FROM manifest_entries WHERE NOT contains(entry, ':')
UNION ALL
SELECT manifest_name, row_no, 0,
       CASE WHEN sample_id IS NULL THEN 'missing_id'
            WHEN contains(sample_id, '/') OR sample_id = '..' THEN 'unsafe_id'
            WHEN locations IS NULL THEN 'no_locations' END AS reason,
       sample_id, NULL
FROM manifest_records WHERE reason IS NOT NULL
UNION ALL
SELECT manifest_name, 0, 0, 'missing_column', NULL, NULL
FROM manifest_files ANTI JOIN manifest_headers USING (manifest_name) WHERE starts_with(manifest_name, 'LIMS')
