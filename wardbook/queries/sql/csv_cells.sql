-- The cells of every CSV header (without a row_id) and of every record that isn't empty.
-- Text with broken quoting has null cells.
WITH texts AS (
    SELECT NULL::BIGINT AS row_id, file_id, regexp_replace(header_text, '^\x{FEFF}', '') AS text FROM csv_files
    UNION ALL
    SELECT row_id, file_id, record_text FROM csv_records WHERE record_text <> ''
)
SELECT
    row_id, file_id,
    CASE WHEN text <> '' AND regexp_full_match(',' || text, '(,("([^"]|"")*"|[^",][^,]*)?)+') THEN list_transform(
        regexp_extract_all(',' || text, ',("([^"]|"")*"|[^",][^,]*)?'),
        lambda cell: if(cell[2] = '"', replace(cell[3:-2], '""', '"'), cell[2:])
    ) END AS cells
FROM texts
