-- Readable records fit for scoring.
WITH readable AS (
    SELECT * EXCLUDE (corrupt_record, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, record_pos) AS rn
        FROM citation_records WHERE corrupt_record IS NULL
    ) WHERE rn = 1
)
SELECT source_file, record_pos, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list, correspondence FROM readable
WHERE author_list IS NOT NULL
      AND coalesce(list_contains(list_filter(publication_type_list, lambda t: t IS NOT NULL), 'D016428'), false)
      AND NOT coalesce(list_has_any(list_filter(publication_type_list, lambda t: t IS NOT NULL),
                                    ['D016420', 'D016454', 'D016440', 'D016441', 'D016425']), false)
      AND regexp_full_match(journal.pub_year, '[+-]?[0-9]+')
      AND TRY_CAST(journal.pub_year AS DECIMAL(38, 0)) >= 2021
