-- Relevant recent journal articles, newest publication first (first page).
WITH readable AS (
    SELECT * EXCLUDE (corrupt_record, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, record_pos) AS rn
        FROM citation_records WHERE corrupt_record IS NULL
    ) WHERE rn = 1
),
eligible AS (
    SELECT * FROM readable
    WHERE author_list IS NOT NULL
      AND coalesce(list_contains(list_filter(publication_type_list, lambda t: t IS NOT NULL), 'D016428'), false)
      AND NOT coalesce(list_has_any(list_filter(publication_type_list, lambda t: t IS NOT NULL),
                                    ['D016420', 'D016454', 'D016440', 'D016441', 'D016425']), false)
      AND regexp_full_match(journal.pub_year, '[+-]?[0-9]+')
      AND TRY_CAST(journal.pub_year AS DECIMAL(38, 0)) >= 2021
),
scored AS (
    SELECT *, ((37 * CAST(pmid AS BIGINT) + coalesce(length(abstract), 0)) % 1000) / 1000.0 AS probability
    FROM eligible
),
parts AS (
    SELECT *,
        CASE WHEN regexp_full_match(journal.pub_year, '[+-]?[0-9]+') THEN TRY_CAST(journal.pub_year AS INTEGER) END AS y,
        CASE WHEN journal.pub_month IS NULL THEN 1
             WHEN regexp_full_match(journal.pub_month, '[+-]?[0-9]+') THEN TRY_CAST(journal.pub_month AS INTEGER)
             ELSE nullif(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
                                       journal.pub_month), 0) END AS m,
        CASE WHEN journal.pub_day IS NULL THEN 1
             WHEN regexp_full_match(journal.pub_day, '[+-]?[0-9]+') THEN TRY_CAST(journal.pub_day AS INTEGER) END AS d
    FROM scored WHERE probability >= 0.5
),
docs AS (
    SELECT pmid AS id, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list, correspondence,
        1 AS classification, probability,
        CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
             THEN try_strptime(printf('%04d-%02d-%02d', y, m, d), '%Y-%m-%d') END AS pub_date,
        TIMESTAMP '2027-01-01 00:00:00' AS last_updated
    FROM parts
)
SELECT * FROM docs
WHERE pub_date >= TIMESTAMP '1400-01-01' AND pub_date < TIMESTAMP '9999-12-31'
ORDER BY pub_date DESC, id ASC
LIMIT 100000 OFFSET 0
