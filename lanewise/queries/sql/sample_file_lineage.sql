-- uses: file_owners, library_samples, select_files
SELECT sample_idx, library_idx, dir_path, file_name, size_bytes,
       count(DISTINCT sample_idx) OVER (PARTITION BY dir_path, file_name) AS n_samples,
       (SELECT count(DISTINCT manifest_name) FROM select_files s
        WHERE s.dir_path = f.dir_path AND s.file_name = f.file_name) AS n_manifests
FROM file_owners f JOIN (SELECT DISTINCT library_idx, sample_idx FROM library_samples) USING (library_idx)
