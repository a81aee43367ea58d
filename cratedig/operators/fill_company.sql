SELECT * REPLACE (coalesce(company, 'NA') AS company)
FROM store_customer
