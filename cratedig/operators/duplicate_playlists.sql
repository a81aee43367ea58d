SELECT * FROM playlist p WHERE EXISTS (SELECT 1 FROM playlist q WHERE q.name = p.name AND q.playlist_id <> p.playlist_id)
