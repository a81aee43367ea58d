SELECT * REPLACE (coalesce(state, 'None') AS state)
FROM store_customer
