SELECT playlist_id, count(track_id) AS total_tracks_count, count(DISTINCT track_id) AS distinct_tracks_count FROM playlist_track GROUP BY playlist_id
