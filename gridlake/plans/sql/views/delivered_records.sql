-- uses: delivered_headers
SELECT l.*,
    CASE WHEN NOT well_quoted THEN 'broken_quoting'
         WHEN len(fields) > coalesce(width, 0) THEN 'surplus_fields' END AS reason
FROM delivered_lines l
LEFT JOIN (SELECT DISTINCT file_id, width FROM delivered_headers) USING (file_id)
WHERE line_no > 1
