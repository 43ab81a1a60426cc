-- uses: named_records, manifest_locations, run_facts
WITH listed AS (
    SELECT manifest_name, sample_id, dir_path FROM manifest_locations
), catalogued AS (
    SELECT manifest_name, sample_id, rawdata_path AS dir_path
    FROM named_records JOIN libraries ON library_name = sample_id JOIN run_facts USING (library_idx)
    WHERE rawdata_path IS NOT NULL
)
SELECT *, 'not_in_manifest' AS finding FROM (FROM catalogued EXCEPT FROM listed)
UNION ALL
SELECT *, if(sample_id IN (SELECT library_name FROM libraries), 'not_in_catalog', 'unknown_sample')
FROM (FROM listed EXCEPT FROM catalogued)
