-- Landed rows with an author list (an empty list passes).
SELECT * FROM citation_records WHERE author_list IS NOT NULL
