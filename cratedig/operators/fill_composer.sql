SELECT track_id, name, album_id, media_type_id, genre_id, coalesce(composer, 'Unknown') AS composer, milliseconds FROM track
