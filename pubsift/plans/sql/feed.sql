-- The feed's first page with default arguments, in feed order.
SELECT id, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list, correspondence, classification, probability, pub_date, last_updated FROM article_store
WHERE last_updated >= TIMESTAMPTZ '1400-01-01 00:00:00+00' AND last_updated < TIMESTAMPTZ '9999-12-31 00:00:00+00'
  AND pub_date >= TIMESTAMPTZ '1400-01-01 00:00:00+00' AND pub_date < TIMESTAMPTZ '9999-12-31 00:00:00+00'
ORDER BY pub_date DESC, id ASC
LIMIT 100000 OFFSET 0
