-- uses: manifest_cells, manifest_headers
SELECT manifest_name, row_number() OVER (PARTITION BY manifest_name ORDER BY record_no)::INTEGER AS row_no,
       max(text) FILTER (column_no = id_at) AS sample_id, max(text) FILTER (column_no = locations_at) AS locations
FROM manifest_cells JOIN manifest_headers USING (manifest_name)
WHERE record_no > 2
GROUP BY manifest_name, record_no
