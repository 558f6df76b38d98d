-- uses: delivered_cells
SELECT file_id, dataset,
    (SELECT count(*) FROM delivered_records r WHERE r.file_id = f.file_id AND reason IS NULL)
        AS n_stored,
    (SELECT count(reason) FROM delivered_records r WHERE r.file_id = f.file_id) AS n_rejected,
    (SELECT count(*) FROM delivered_cells c WHERE c.file_id = f.file_id AND cell IS NULL)
        AS n_null_cells
FROM raw_files f
