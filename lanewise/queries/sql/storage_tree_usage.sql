-- uses: storage_inventory
WITH levels AS (
    SELECT regexp_extract_all(dir_path, '[^/]+') AS pieces, unnest(range(len(pieces) + 1))::INTEGER AS depth, size_bytes
    FROM storage_inventory
)
SELECT concat('/', array_to_string(pieces[1:depth], '/')) AS folder, depth, count(*) AS n_files,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM levels GROUP BY folder, depth
