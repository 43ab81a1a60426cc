-- The cells of each manifest, numbered by record and column. Split at its quotes, a file is inside a quoted cell in
-- every second piece. Control characters take the place of the commas and line ends in the other pieces.
WITH marked AS (
    SELECT manifest_name,
           array_to_string(list_transform(
               string_split(replace(regexp_replace(csv_text, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)), '"'),
               lambda piece, i: if(i % 2 = 0, piece, translate(piece, ',' || chr(10), chr(31) || chr(30)))
           ), '"') AS text
    FROM manifest_files WHERE starts_with(manifest_name, 'LIMS')
), records AS (
    SELECT manifest_name, generate_subscripts(string_split(text, chr(30)), 1) AS record_no,
           unnest(string_split(text, chr(30))) AS record
    FROM marked
), cells AS (
    SELECT manifest_name, record_no, generate_subscripts(string_split(record, chr(31)), 1) AS column_no,
           unnest(string_split(record, chr(31))) AS cell
    FROM records WHERE record != ''
)
SELECT manifest_name, record_no, column_no,
       nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '') AS text
FROM cells
