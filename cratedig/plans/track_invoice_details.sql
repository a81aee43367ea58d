WITH fact AS (
    SELECT l.invoice_line_id, l.invoice_id, l.track_id, l.unit_price, l.quantity,
           t.name AS track_name, t.album_id, t.media_type_id, t.genre_id,
           i.customer_id, i.invoice_date, i.billing_address, i.billing_city,
           i.billing_state, i.billing_country, i.billing_postal_code
    FROM invoice_line l
    JOIN invoice i ON l.invoice_id = i.invoice_id
    JOIN track t ON l.track_id = t.track_id
)
SELECT * FROM fact
