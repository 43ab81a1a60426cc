WITH writes AS (
    SELECT dir_path, file_name, modified_at,
           modified_at - lag(modified_at) OVER (PARTITION BY dir_path ORDER BY modified_at) AS pause
    FROM storage_files WHERE modified_at IS NOT NULL GROUP BY dir_path, file_name, modified_at
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY dir_path ORDER BY modified_at) AS session_no
    FROM writes
)
SELECT dir_path, min(modified_at) AS started_at, max(modified_at) AS ended_at, count(*) AS n_writes,
       count(DISTINCT file_name) AS n_files
FROM numbered GROUP BY dir_path, session_no
