-- uses: manifest_cells
-- Where the two required columns are, in the manifests that have both.
SELECT manifest_name, min(column_no) FILTER (text = '대상정보') AS id_at,
       min(column_no) FILTER (text = '데이터') AS locations_at
FROM manifest_cells WHERE record_no = 1
GROUP BY manifest_name HAVING id_at IS NOT NULL AND locations_at IS NOT NULL
