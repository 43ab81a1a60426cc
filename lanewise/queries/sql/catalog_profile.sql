-- Every cell becomes a row with its column's name and type and its value as text.
WITH cells AS (
    SELECT 'analysis_groups' AS table_name, * FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM analysis_groups) ON COLUMNS(*))
    UNION ALL SELECT 'analyses', * FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM analyses) ON COLUMNS(*))
    UNION ALL SELECT 'libraries', * FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM libraries) ON COLUMNS(*))
    UNION ALL SELECT 'samples', * FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM samples) ON COLUMNS(*))
    UNION ALL SELECT 'runs', * FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM runs) ON COLUMNS(*))
    UNION ALL SELECT 'run_run_group', * FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM run_run_group) ON COLUMNS(*))
    UNION ALL SELECT 'run_groups', * FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM run_groups) ON COLUMNS(*))
    UNION ALL SELECT 'seq_results', * FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM seq_results) ON COLUMNS(*))
    UNION ALL SELECT 'delivery_details', * FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM delivery_details) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, count(*) AS n_rows, count(*) - count(value.text) AS n_null,
       if(max(value.kind) = 'VARCHAR', count(*) FILTER (trim(value.text, ' ') = ''), NULL) AS n_blank
FROM cells GROUP BY table_name, name
