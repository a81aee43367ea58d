SELECT name, count(DISTINCT genre_id) AS cnt FROM genre GROUP BY name
