-- uses: storage_directories, run_facts
WITH used AS (
    SELECT project_idx, dir_path, total_bytes, count(*) OVER (PARTITION BY dir_path) AS n_projects
    FROM run_facts JOIN analysis_groups USING (analysis_group_idx) JOIN storage_directories ON dir_path = rawdata_path
    GROUP BY project_idx, dir_path, total_bytes
)
SELECT project_idx, count(*) AS n_dirs, sum(if(n_projects = 1, total_bytes, 0))::BIGINT AS own_bytes,
       sum(total_bytes / n_projects) AS charged_bytes
FROM used GROUP BY project_idx
