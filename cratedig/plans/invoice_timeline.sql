WITH fact AS (
    SELECT l.invoice_line_id, l.invoice_id, l.track_id, l.unit_price, l.quantity,
           t.name AS track_name, t.album_id, t.media_type_id, t.genre_id,
           i.customer_id, i.invoice_date, i.billing_address, i.billing_city,
           i.billing_state, i.billing_country, i.billing_postal_code
    FROM invoice_line l
    JOIN invoice i ON l.invoice_id = i.invoice_id
    JOIN track t ON l.track_id = t.track_id
),
inv AS (
    SELECT customer_id, invoice_id, invoice_date, count(DISTINCT track_id) AS cnt_of_tracks,
           CAST(sum(unit_price * quantity) AS DECIMAL(18,2)) AS total_invoice_value
    FROM fact GROUP BY customer_id, invoice_id, invoice_date
), tl AS (
    SELECT customer_id, invoice_id, cnt_of_tracks, total_invoice_value, invoice_date,
           CAST(coalesce(date_diff('day', CAST(lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS DATE), CAST(invoice_date AS DATE)), 0) AS INTEGER) AS day_from_last_invoice,
           CAST(sum(cnt_of_tracks) OVER r AS BIGINT) AS runn_total_of_cnt_of_track,
           CAST(sum(total_invoice_value) OVER r AS DECIMAL(18,2)) AS runn_total_of_invoice_value
    FROM inv
    WINDOW r AS (PARTITION BY customer_id ORDER BY invoice_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT * FROM tl
