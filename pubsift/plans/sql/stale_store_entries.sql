-- Stored articles whose current revision no longer passes screening, with the first reason.
WITH readable AS (
    SELECT * EXCLUDE (corrupt_record, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, record_pos) AS rn
        FROM citation_records WHERE corrupt_record IS NULL
    ) WHERE rn = 1
),
current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY source_file DESC, record_pos DESC) AS k
        FROM readable WHERE pmid IN (SELECT id FROM article_store)
    ) WHERE k = 1
),
flagged AS (
    SELECT pmid AS id, source_file, record_pos,
        CASE
            WHEN coalesce(list_contains(list_filter(publication_type_list, lambda t: t IS NOT NULL), 'D016441'), false)
                THEN 'retracted'
            WHEN author_list IS NULL THEN 'no_authors'
            WHEN NOT (coalesce(list_contains(list_filter(publication_type_list, lambda t: t IS NOT NULL), 'D016428'), false)
                      AND NOT coalesce(list_has_any(list_filter(publication_type_list, lambda t: t IS NOT NULL),
                                                    ['D016420', 'D016454', 'D016440', 'D016441', 'D016425']), false))
                THEN 'excluded_type'
            WHEN NOT coalesce(regexp_full_match(journal.pub_year, '[+-]?[0-9]+')
                              AND TRY_CAST(journal.pub_year AS DECIMAL(38, 0)) >= 2021, false)
                THEN 'before_min_year'
        END AS reason
    FROM current
)
SELECT id, source_file, record_pos, reason FROM flagged WHERE reason IS NOT NULL
