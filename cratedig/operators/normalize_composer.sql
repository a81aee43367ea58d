SELECT track_id, name, album_id, media_type_id, genre_id,
       CASE WHEN composer LIKE '%AC/DC%' OR composer LIKE '%Mundo Livre S/A%' OR composer LIKE '%Luciana Souza/Romero Lubambo%' THEN composer ELSE replace(composer, '/', ', ') END AS composer, milliseconds
FROM track
