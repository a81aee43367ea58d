SELECT name, count(DISTINCT track_id) AS cnt FROM track GROUP BY name
