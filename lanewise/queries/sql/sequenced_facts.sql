-- uses: run_facts, results, apportion_bases
-- The facts that have a library, with the columns of their result and run.
SELECT f.*, s.* EXCLUDE (seq_idx, run_idx, totalbases), b.totalbases_1, b.totalbases_2,
       r.planned_output, r.r2_report_path, r.library_index.library_index_idx AS library_index_idx,
       coalesce(regexp_matches(f.read_mode, '[Pp][Ee]'), false) AS paired
FROM run_facts f
JOIN results s ON s.seq_idx = f.seq_idx
JOIN apportion_bases b ON b.seq_idx = f.seq_idx
JOIN runs r ON r.run_idx = f.run_idx
