-- uses: delivered_records
SELECT r.file_id, r.dataset, line_no, ordinal, column_name,
    CASE WHEN fields[ordinal] NOT IN ('', 'NA', 'N/A', 'NULL', 'None', 'NaN', 'nan')
        THEN fields[ordinal] END AS cell
FROM delivered_records r
JOIN delivered_headers USING (file_id)
WHERE reason IS NULL
