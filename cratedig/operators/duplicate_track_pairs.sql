WITH t AS (
    SELECT track.*, count(track_id) OVER (PARTITION BY name) AS cnt FROM track
)
SELECT a.track_id AS t1_track_id, a.name AS t1_name, a.album_id AS t1_album_id, a.media_type_id AS t1_media_type_id,
       a.genre_id AS t1_genre_id, a.composer AS t1_composer, a.milliseconds AS t1_milliseconds, a.cnt AS t1_cnt,
       b.track_id AS t2_track_id, b.name AS t2_name, b.album_id AS t2_album_id, b.media_type_id AS t2_media_type_id,
       b.genre_id AS t2_genre_id, b.composer AS t2_composer, b.milliseconds AS t2_milliseconds, b.cnt AS t2_cnt
FROM t a JOIN t b
  ON a.name = b.name AND a.album_id = b.album_id AND a.genre_id = b.genre_id
 AND a.milliseconds = b.milliseconds AND a.track_id <> b.track_id
