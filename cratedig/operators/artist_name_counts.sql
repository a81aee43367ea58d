SELECT name, count(DISTINCT artist_id) AS cnt FROM artist GROUP BY name
