SELECT 'fk_customer_employee' AS constraint_name, count(*) AS child_rows, count(*) FILTER (WHERE support_rep_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE support_rep_id IS NOT NULL AND support_rep_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)) AS orphan_rows
FROM store_customer
