-- Each pmid's current revision among readable records.
WITH readable AS (
    SELECT * EXCLUDE (corrupt_record, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, record_pos) AS rn
        FROM citation_records WHERE corrupt_record IS NULL
    ) WHERE rn = 1
)
SELECT source_file, record_pos, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list, correspondence FROM (
    SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY source_file DESC, record_pos DESC) AS k FROM readable
) WHERE k = 1
