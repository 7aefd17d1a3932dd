-- Requested ids that no readable record holds.
WITH ids AS (
    SELECT DISTINCT regexp_replace(pmid, '^\s+|\s+$', '', 'g') AS pmid FROM id_requests
    WHERE pmid IS NOT NULL AND regexp_replace(pmid, '^\s+|\s+$', '', 'g') <> ''
)
SELECT pmid FROM ids
WHERE pmid NOT IN (SELECT pmid FROM citation_records WHERE corrupt_record IS NULL AND pmid IS NOT NULL)
