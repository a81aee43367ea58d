SELECT * FROM track
