-- Positions 1001 to 1500 of the newest-first order.
SELECT * FROM (
    SELECT id, pub_date, row_number() OVER (ORDER BY pub_date DESC NULLS LAST, id ASC) AS rank FROM article_store
) WHERE rank > 1000 AND rank <= 1500
