WITH typed AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(id_text, ' *[0-9]{1,18} *') THEN try_cast(id_text AS BIGINT) END AS requested_idx
    FROM export_requests
), found AS (
    SELECT request_id, requested_idx,
           string_split(coalesce(nullif(merge_analysis_group_indexes, ''), requested_idx::VARCHAR), ',') AS tokens
    FROM typed JOIN analysis_groups ON analysis_group_idx = requested_idx
), members AS (
    SELECT request_id, requested_idx, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token FROM found
)
SELECT request_id, pos::INTEGER AS pos, requested_idx,
       CASE WHEN regexp_full_match(token, ' *[0-9]{1,18} *') THEN try_cast(token AS BIGINT) END AS analysis_group_idx,
       if(analysis_group_idx IS NULL, 'bad_token', 'ok') AS outcome
FROM members
UNION ALL
SELECT request_id, 1, requested_idx, NULL, if(requested_idx IS NULL, 'bad_id', 'unknown_id')
FROM typed ANTI JOIN found USING (request_id)
