WITH cust AS (
    SELECT customer_id, first_name, last_name, coalesce(company, 'NA') AS company, address, city,
           coalesce(state, 'None') AS state, country, coalesce(postal_code, 'None') AS postal_code,
           coalesce(phone, 'None') AS phone, coalesce(fax, 'None') AS fax, email, support_rep_id
    FROM store_customer
)
SELECT * FROM cust
