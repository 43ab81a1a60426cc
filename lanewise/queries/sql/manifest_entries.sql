-- uses: named_records
-- Each line of each usable record's locations.
SELECT manifest_name, row_no, generate_subscripts(string_split(locations, chr(10)), 1)::INTEGER AS pos, sample_id,
       unnest(string_split(locations, chr(10))) AS entry
FROM named_records
