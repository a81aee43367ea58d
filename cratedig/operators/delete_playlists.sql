SELECT * FROM playlist WHERE playlist_id IS NULL OR playlist_id NOT IN (2, 4, 6, 7)
