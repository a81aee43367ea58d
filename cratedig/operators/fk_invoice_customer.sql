SELECT 'fk_invoice_customer' AS constraint_name, count(*) AS child_rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM store_customer WHERE customer_id IS NOT NULL)) AS orphan_rows
FROM invoice
