-- Every CSV record's cells beside the column names of its file.
WITH split AS (FROM {{csv_cells}})
SELECT record.row_id, file_id, record.cells, coalesce(header.cells, []) AS names
FROM split record JOIN split header USING (file_id)
WHERE record.row_id IS NOT NULL AND header.row_id IS NULL
