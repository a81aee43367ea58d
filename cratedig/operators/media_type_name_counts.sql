SELECT name, count(media_type_id) AS cnt FROM media_type GROUP BY name
