-- uses: manifest_entries
SELECT manifest_name, row_no, pos, sample_id, split_part(entry, ':', 2) AS dir_path
FROM manifest_entries WHERE contains(entry, ':')
