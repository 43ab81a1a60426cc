-- uses: storage_directories, usable_results
SELECT dir_path,
       if(dir_path IN (SELECT unnest(rawdata).rawdata_path FROM seq_results), 'unusable', 'unregistered') AS reason,
       n_files, total_bytes, rank() OVER (ORDER BY total_bytes DESC) AS size_rank
FROM storage_directories ANTI JOIN usable_results ON rawdata_path = dir_path
