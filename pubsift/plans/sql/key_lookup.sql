-- Stored rows for the requested ids.
WITH ids AS (
    SELECT DISTINCT regexp_replace(pmid, '^\s+|\s+$', '', 'g') AS pmid FROM id_requests
    WHERE pmid IS NOT NULL AND regexp_replace(pmid, '^\s+|\s+$', '', 'g') <> ''
)
SELECT id, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list, correspondence, classification, probability, pub_date, last_updated FROM article_store WHERE id IN (SELECT pmid FROM ids)
