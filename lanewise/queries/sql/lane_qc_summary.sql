-- uses: lane_results, apportion_bases
SELECT run_group_idx, lane, count(DISTINCT run_idx) AS n_runs, count(*) AS n_results,
       sum(totalbases)::BIGINT AS totalbases,
       sum(q30_more_bases_r1)::DOUBLE / nullif(sum(totalbases_1), 0) AS q30_r1,
       sum(q30_more_bases_r2)::DOUBLE / nullif(sum(totalbases_2), 0) AS q30_r2,
       sum(n_count)::DOUBLE / nullif(sum(totalbases), 0) AS n_share
FROM lane_results JOIN apportion_bases USING (seq_idx) GROUP BY run_group_idx, lane
