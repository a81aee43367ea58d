SELECT employee_id, first_name, last_name, title,
       CASE WHEN phone IS NOT NULL AND phone NOT LIKE '%+%' THEN concat('+', phone) ELSE phone END AS phone,
       CASE WHEN phone IS NOT NULL AND phone NOT LIKE '%+%' THEN concat('+', coalesce(fax, '')) ELSE fax END AS fax,
       email
FROM employee
