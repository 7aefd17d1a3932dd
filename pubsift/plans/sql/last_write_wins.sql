-- Relevant documents (0.5), the last to arrive per id.
WITH readable AS (
    SELECT * EXCLUDE (corrupt_record, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, record_pos) AS rn
        FROM citation_records WHERE corrupt_record IS NULL
    ) WHERE rn = 1
),
parts AS (
    SELECT *, ((37 * TRY_CAST(pmid AS BIGINT) + coalesce(length(abstract), 0)) % 1000) / 1000.0 AS probability, CASE WHEN regexp_full_match(journal.pub_year, '[+-]?[0-9]+') THEN TRY_CAST(journal.pub_year AS INTEGER) END AS y,
        CASE WHEN journal.pub_month IS NULL THEN 1
             WHEN regexp_full_match(journal.pub_month, '[+-]?[0-9]+') THEN TRY_CAST(journal.pub_month AS INTEGER)
             ELSE nullif(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
                                       journal.pub_month), 0) END AS m,
        CASE WHEN journal.pub_day IS NULL THEN 1
             WHEN regexp_full_match(journal.pub_day, '[+-]?[0-9]+') THEN TRY_CAST(journal.pub_day AS INTEGER) END AS d
    FROM readable WHERE ((37 * TRY_CAST(pmid AS BIGINT) + coalesce(length(abstract), 0)) % 1000) / 1000.0 >= 0.5
),
docs AS (
    SELECT pmid AS id, *, CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
             THEN try_strptime(printf('%04d-%02d-%02d', y, m, d), '%Y-%m-%d') END AS pub_date, TIMESTAMP '2027-01-01 00:00:00' AS last_updated,
        row_number() OVER (PARTITION BY pmid ORDER BY source_file DESC, record_pos DESC) AS k
    FROM parts
)
SELECT id, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list, correspondence,
    1 AS classification, probability, pub_date, last_updated
FROM docs WHERE k = 1
