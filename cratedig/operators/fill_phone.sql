SELECT * REPLACE (coalesce(phone, 'None') AS phone)
FROM store_customer
