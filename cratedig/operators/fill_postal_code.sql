SELECT * REPLACE (coalesce(postal_code, 'None') AS postal_code)
FROM store_customer
