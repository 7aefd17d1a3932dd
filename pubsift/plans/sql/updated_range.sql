-- Stored rows last updated in [2025-03-01, 2025-09-01).
SELECT id, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list, correspondence, classification, probability, pub_date, last_updated FROM article_store
WHERE last_updated >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND last_updated < TIMESTAMPTZ '2025-09-01 00:00:00+00'
