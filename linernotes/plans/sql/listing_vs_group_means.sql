-- Each listing against the means of its album and its genre.
SELECT
    number, album_name, track_genre, popularity,
    avg(popularity) FILTER (album_name IS NOT NULL) OVER (PARTITION BY album_name)
        AS avg_album_popularity,
    popularity - avg_album_popularity AS album_diff,
    avg(popularity) FILTER (track_genre IS NOT NULL) OVER (PARTITION BY track_genre)
        AS avg_genre_popularity,
    popularity - avg_genre_popularity AS genre_diff
FROM tracks
