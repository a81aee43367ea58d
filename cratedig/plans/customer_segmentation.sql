WITH li AS (
    SELECT l.invoice_line_id, l.invoice_id, l.track_id, l.unit_price, l.quantity,
           i.customer_id, i.invoice_date, i.billing_city, i.billing_country
    FROM invoice_line l LEFT JOIN invoice i ON l.invoice_id = i.invoice_id
),
sinv AS (
    SELECT customer_id, invoice_id, max(invoice_date) AS invoice_date, count(quantity) AS lines,
           count(DISTINCT track_id) AS tracks, CAST(sum(unit_price * quantity) AS DECIMAL(18,2)) AS value
    FROM li WHERE customer_id IS NOT NULL GROUP BY customer_id, invoice_id
), sgap AS (
    SELECT *, date_diff('day', CAST(lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS DATE),
                        CAST(invoice_date AS DATE)) AS gap
    FROM sinv
), seg0 AS (
    SELECT customer_id,
           CAST(12 * (year(max(invoice_date)) - year(min(invoice_date))) + month(max(invoice_date)) - month(min(invoice_date)) AS INTEGER) AS since_months,
           count(*) AS cnt_of_purchases,
           CAST(trunc(sum(gap) / count(gap)) AS BIGINT) AS avg_purchase_frequency_in_days,
           sum(lines) AS total_track_count, sum(tracks) AS total_unique_tracks,
           CASE WHEN (100 * count(value)) <> 0 THEN CAST(CAST((CASE WHEN (CAST((sum(value)) * 100 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (100 * count(value)) < 0 THEN -1 ELSE 1 END) * ((2 * 100 * abs(CAST((sum(value)) * 100 AS HUGEINT)) + abs(100 * count(value))) // (2 * abs(100 * count(value)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_purchase_amount,
           CAST(sum(value) AS DECIMAL(18,2)) AS total_amount_spent,
           CAST(CASE WHEN (count(*)) <> 0 THEN CAST((CASE WHEN (sum(lines)) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (count(*)) < 0 THEN -1 ELSE 1 END) * ((2 * 1 * abs(sum(lines)) + abs(count(*))) // (2 * abs(count(*)))) AS DECIMAL(18,0)) END AS BIGINT) AS avg_basket_size
    FROM sgap GROUP BY customer_id
), seg AS (
    SELECT customer_id, CASE WHEN since_months <= 36 THEN 'New' ELSE 'Long-Term' END AS customer_type,
           since_months, cnt_of_purchases, avg_purchase_frequency_in_days, total_track_count, total_unique_tracks,
           avg_purchase_amount, total_amount_spent, avg_basket_size
    FROM seg0
)
SELECT * FROM seg
