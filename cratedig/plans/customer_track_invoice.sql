WITH li AS (
    SELECT l.invoice_line_id, l.invoice_id, l.track_id, l.unit_price, l.quantity,
           i.customer_id, i.invoice_date, i.billing_city, i.billing_country
    FROM invoice_line l LEFT JOIN invoice i ON l.invoice_id = i.invoice_id
)
SELECT * FROM li
