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
)
SELECT c.customer_id, c.first_name, c.last_name, c.company, c.city, c.state, c.country, c.email,
       c.support_rep_id, s.total_amount
FROM cust c
LEFT JOIN (SELECT customer_id, CAST(sum(unit_price * quantity) AS DECIMAL(18,2)) AS total_amount
           FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id) s
  ON c.customer_id = s.customer_id
