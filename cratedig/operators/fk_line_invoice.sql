SELECT 'fk_line_invoice' AS constraint_name, count(*) AS child_rows, count(*) FILTER (WHERE invoice_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoice WHERE invoice_id IS NOT NULL)) AS orphan_rows
FROM invoice_line
