-- Stored rows published in [2021-01-01, 2026-01-01).
SELECT id, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list, correspondence, classification, probability, pub_date, last_updated FROM article_store
WHERE pub_date >= TIMESTAMPTZ '2021-01-01 00:00:00+00' AND pub_date < TIMESTAMPTZ '2026-01-01 00:00:00+00'
