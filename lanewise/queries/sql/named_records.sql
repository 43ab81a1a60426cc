-- uses: manifest_records
-- The records whose sample id is a safe folder name.
SELECT * FROM manifest_records WHERE NOT contains(sample_id, '/') AND sample_id != '..'
