SELECT 'fk_customer_employee' AS constraint_name, customer_id AS child_id, support_rep_id AS orphan_key FROM store_customer
WHERE support_rep_id IS NOT NULL AND support_rep_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)
UNION ALL
SELECT 'fk_invoice_customer' AS constraint_name, invoice_id AS child_id, customer_id AS orphan_key FROM invoice
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM store_customer WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'fk_line_invoice' AS constraint_name, invoice_line_id AS child_id, invoice_id AS orphan_key FROM invoice_line
WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoice WHERE invoice_id IS NOT NULL)
UNION ALL
SELECT 'fk_line_track' AS constraint_name, invoice_line_id AS child_id, track_id AS orphan_key FROM invoice_line
WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track WHERE track_id IS NOT NULL)
