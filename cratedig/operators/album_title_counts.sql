SELECT title, count(DISTINCT album_id) AS cnt FROM album GROUP BY title
