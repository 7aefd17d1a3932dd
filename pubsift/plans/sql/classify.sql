-- Every readable record with the stand-in score and its label at 0.5.
WITH readable AS (
    SELECT * EXCLUDE (corrupt_record, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, record_pos) AS rn
        FROM citation_records WHERE corrupt_record IS NULL
    ) WHERE rn = 1
)
SELECT source_file, record_pos, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list, correspondence, ((37 * TRY_CAST(pmid AS BIGINT) + coalesce(length(abstract), 0)) % 1000) / 1000.0 AS probability,
    CASE WHEN ((37 * TRY_CAST(pmid AS BIGINT) + coalesce(length(abstract), 0)) % 1000) / 1000.0 >= 0.5 THEN 1 ELSE 0 END AS classification
FROM readable
