-- The latest listing with size, modification time and type.
SELECT name, TRY_CAST(element_at(facts, 'size')[1] AS BIGINT) AS size,
    try_strptime(element_at(facts, 'modify')[1], '%Y%m%d%H%M%S') AS modified,
    element_at(facts, 'type')[1] AS type
FROM file_listing WHERE listed_at = (SELECT max(listed_at) FROM file_listing)
