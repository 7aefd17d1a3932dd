-- The first three stored ids in id order.
SELECT id FROM article_store ORDER BY id LIMIT 3
