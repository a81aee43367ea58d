SELECT 'fk_customer_employee' AS constraint_name, count(*) AS child_rows, count(*) FILTER (WHERE support_rep_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE support_rep_id IS NOT NULL AND support_rep_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)) AS orphan_rows
FROM store_customer
UNION ALL
SELECT 'fk_invoice_customer' AS constraint_name, count(*) AS child_rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM store_customer WHERE customer_id IS NOT NULL)) AS orphan_rows
FROM invoice
UNION ALL
SELECT 'fk_line_invoice' AS constraint_name, count(*) AS child_rows, count(*) FILTER (WHERE invoice_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoice WHERE invoice_id IS NOT NULL)) AS orphan_rows
FROM invoice_line
UNION ALL
SELECT 'fk_line_track' AS constraint_name, count(*) AS child_rows, count(*) FILTER (WHERE track_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track WHERE track_id IS NOT NULL)) AS orphan_rows
FROM invoice_line
