WITH aa AS (
    SELECT a.album_id, a.title AS album_title, a.artist_id, r.name AS artist_name
    FROM album a JOIN artist r ON a.artist_id = r.artist_id
)
SELECT * FROM aa
