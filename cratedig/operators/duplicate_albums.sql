SELECT * FROM album p WHERE EXISTS (SELECT 1 FROM album q WHERE q.title = p.title AND q.album_id <> p.album_id)
