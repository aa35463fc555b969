-- An export reads back as the catalogue itself.
SELECT * FROM tracks
