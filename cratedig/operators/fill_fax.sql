SELECT * REPLACE (coalesce(fax, 'None') AS fax)
FROM store_customer
