-- uses: run_facts, service_descriptors, customer_tier, library_yield, quality_rates, qc_verdict
-- uses: library_kits_and_lengths, lane_labels, storage_locations
SELECT analysis_group_idx, library_idx, delivery_name_array, library_name, kit_array, service_idx, y.library_output,
       request_library_size, library_size, planned_output, real_output, totalbases, totalreads, readlength_array,
       fastqc_array, rawdata_path_array, n_rate, COLUMNS('_rate_r[12]$'), qc_result, customer_class, species,
       service_output
FROM (SELECT DISTINCT analysis_group_idx, library_idx, delivery_name_array FROM run_facts)
JOIN service_descriptors USING (analysis_group_idx)
JOIN customer_tier USING (analysis_group_idx)
LEFT JOIN libraries USING (library_idx)
LEFT JOIN library_yield y USING (analysis_group_idx, library_idx)
LEFT JOIN quality_rates USING (analysis_group_idx, library_idx)
LEFT JOIN qc_verdict USING (analysis_group_idx, library_idx)
LEFT JOIN library_kits_and_lengths USING (analysis_group_idx, library_idx)
LEFT JOIN lane_labels USING (analysis_group_idx, library_idx)
LEFT JOIN storage_locations USING (analysis_group_idx, library_idx)
WHERE NOT is_conflict
