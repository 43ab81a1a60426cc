-- uses: manifest_locations, select_files
SELECT DISTINCT manifest_name, sample_id, dir_path,
       CASE WHEN dir_path NOT IN (SELECT dir_path FROM storage_files) THEN 'no_directory'
            WHEN EXISTS (FROM storage_files f WHERE f.dir_path = m.dir_path AND starts_with(f.file_name, m.sample_id))
                THEN 'other_suffix'
            ELSE 'no_sample_file' END AS reason
FROM manifest_locations m ANTI JOIN select_files USING (manifest_name, sample_id, dir_path)
