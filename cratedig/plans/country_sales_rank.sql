WITH fact AS (
    SELECT l.invoice_line_id, l.invoice_id, l.track_id, l.unit_price, l.quantity,
           t.name AS track_name, t.album_id, t.media_type_id, t.genre_id,
           i.customer_id, i.invoice_date, i.billing_address, i.billing_city,
           i.billing_state, i.billing_country, i.billing_postal_code
    FROM invoice_line l
    JOIN invoice i ON l.invoice_id = i.invoice_id
    JOIN track t ON l.track_id = t.track_id
),
cust AS (
    SELECT customer_id, first_name, last_name, coalesce(company, 'NA') AS company, address, city,
           coalesce(state, 'None') AS state, country, coalesce(postal_code, 'None') AS postal_code,
           coalesce(phone, 'None') AS phone, coalesce(fax, 'None') AS fax, email, support_rep_id
    FROM store_customer
),
csr AS (
    SELECT country, count(DISTINCT f.customer_id) AS cnt_of_customer, count(DISTINCT invoice_id) AS cnt_of_invoice,
           count(DISTINCT track_id) AS cnt_of_tracks,
           CAST(sum(unit_price * quantity) AS DECIMAL(18,2)) AS sales_generated
    FROM fact f JOIN cust c ON f.customer_id = c.customer_id
    GROUP BY country
)
SELECT CAST(dense_rank() OVER (ORDER BY sales_generated DESC NULLS LAST) AS INTEGER) AS country_rank,
       country, cnt_of_customer, cnt_of_invoice, cnt_of_tracks, sales_generated,
       CASE WHEN (CAST(((SELECT sum(sales_generated) FROM csr)) * 100 AS HUGEINT)) <> 0 THEN CAST(CAST((CASE WHEN (CAST((sales_generated) * 100 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (CAST(((SELECT sum(sales_generated) FROM csr)) * 100 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * 10000 * abs(CAST((sales_generated) * 100 AS HUGEINT)) + abs(CAST(((SELECT sum(sales_generated) FROM csr)) * 100 AS HUGEINT))) // (2 * abs(CAST(((SELECT sum(sales_generated) FROM csr)) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS percent_of_total_country_sale
FROM csr
