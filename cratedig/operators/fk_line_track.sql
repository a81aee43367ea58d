SELECT 'fk_line_track' AS constraint_name, count(*) AS child_rows, count(*) FILTER (WHERE track_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track WHERE track_id IS NOT NULL)) AS orphan_rows
FROM invoice_line
