-- The current revision of each requested pmid.
WITH ids AS (
    SELECT DISTINCT regexp_replace(pmid, '^\s+|\s+$', '', 'g') AS pmid FROM id_requests
    WHERE pmid IS NOT NULL AND regexp_replace(pmid, '^\s+|\s+$', '', 'g') <> ''
)
SELECT source_file, record_pos, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list,
    correspondence
FROM (
    SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY source_file DESC, record_pos DESC) AS k
    FROM citation_records WHERE corrupt_record IS NULL AND pmid IN (SELECT pmid FROM ids)
) WHERE k = 1
