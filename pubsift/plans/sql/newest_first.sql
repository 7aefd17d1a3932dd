-- Position of every stored row in the newest-first order.
SELECT id, pub_date, row_number() OVER (ORDER BY pub_date DESC NULLS LAST, id ASC) AS rank FROM article_store
