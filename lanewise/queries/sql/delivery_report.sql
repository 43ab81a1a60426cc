-- uses: report_lines, library_summary
SELECT analysis_group_idx,
       rank() OVER (
           PARTITION BY analysis_group_idx
           ORDER BY translate(library_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') NULLS FIRST
       )::INTEGER AS name_rank,
       library_name, delivery_name_array, kit_array, species, request_library_size, library_size, service_output,
       library_output, real_output, totalreads, readlength_array, request_trimming, request_read, status, n_rate,
       COLUMNS('_rate_r[12]$'), qc_result, fastqc_array, rawdata_path_array
FROM report_lines LEFT JOIN library_summary USING (analysis_group_idx, library_idx)
