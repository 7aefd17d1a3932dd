-- Relevant (0.99) eligible records as documents, one per id, enriched.
WITH landed AS (SELECT * FROM citation_records),
eligible AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, record_pos) AS rn FROM landed WHERE corrupt_record IS NULL
    ) WHERE rn = 1 AND author_list IS NOT NULL
      AND coalesce(list_contains(list_filter(publication_type_list, lambda t: t IS NOT NULL), 'D016428'), false)
      AND NOT coalesce(list_has_any(list_filter(publication_type_list, lambda t: t IS NOT NULL),
                                    ['D016420', 'D016454', 'D016440', 'D016441', 'D016425']), false)
      AND regexp_full_match(journal.pub_year, '[+-]?[0-9]+')
      AND TRY_CAST(journal.pub_year AS DECIMAL(38, 0)) >= 2021
),
parts AS (
    SELECT *, ((37 * TRY_CAST(pmid AS BIGINT) + coalesce(length(abstract), 0)) % 1000) / 1000.0 AS probability, CASE WHEN regexp_full_match(journal.pub_year, '[+-]?[0-9]+') THEN TRY_CAST(journal.pub_year AS INTEGER) END AS y,
        CASE WHEN journal.pub_month IS NULL THEN 1
             WHEN regexp_full_match(journal.pub_month, '[+-]?[0-9]+') THEN TRY_CAST(journal.pub_month AS INTEGER)
             ELSE nullif(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
                                       journal.pub_month), 0) END AS m,
        CASE WHEN journal.pub_day IS NULL THEN 1
             WHEN regexp_full_match(journal.pub_day, '[+-]?[0-9]+') THEN TRY_CAST(journal.pub_day AS INTEGER) END AS d
    FROM eligible WHERE ((37 * TRY_CAST(pmid AS BIGINT) + coalesce(length(abstract), 0)) % 1000) / 1000.0 >= 0.99
),
docs AS (
    SELECT pmid AS id, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list, correspondence,
        1 AS classification, probability, CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
             THEN try_strptime(printf('%04d-%02d-%02d', y, m, d), '%Y-%m-%d') END AS pub_date,
        TIMESTAMPTZ '2027-01-01 00:00:00+00' AS last_updated,
        row_number() OVER (PARTITION BY pmid ORDER BY source_file DESC, record_pos DESC) AS w
    FROM parts
),
supp AS (
    SELECT pmid AS s_pmid, author_list AS s_authors, correspondence AS s_correspondence FROM (
        SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY source_file DESC, record_pos DESC) AS k
        FROM pmc_supplements
    ) WHERE k = 1
),
new_docs AS (
    SELECT * REPLACE (
        CASE WHEN s_pmid IS NULL THEN correspondence
             ELSE coalesce(correspondence, []) || coalesce(s_correspondence, []) END AS correspondence,
        CASE WHEN s_pmid IS NULL THEN author_list ELSE list_transform(author_list, lambda a, i:
            CASE WHEN len(list_filter(coalesce(s_authors, []), lambda x: x.emails IS NOT NULL
                     AND x.fore_name IS NOT DISTINCT FROM a.fore_name AND x.last_name IS NOT DISTINCT FROM a.last_name)) > 0
                  AND NOT coalesce(list_bool_or(list_transform(list_slice(author_list, 1, i - 1),
                        lambda b: b.fore_name IS NOT DISTINCT FROM a.fore_name
                                  AND b.last_name IS NOT DISTINCT FROM a.last_name)), false)
                 THEN struct_update(a, emails := list_filter(flatten(list_reverse(list_transform(list_filter(coalesce(s_authors, []), lambda x: x.emails IS NOT NULL
                     AND x.fore_name IS NOT DISTINCT FROM a.fore_name AND x.last_name IS NOT DISTINCT FROM a.last_name), lambda x: x.emails))) || coalesce(a.emails, []),
                                                          lambda e, j: list_position(flatten(list_reverse(list_transform(list_filter(coalesce(s_authors, []), lambda x: x.emails IS NOT NULL
                     AND x.fore_name IS NOT DISTINCT FROM a.fore_name AND x.last_name IS NOT DISTINCT FROM a.last_name), lambda x: x.emails))) || coalesce(a.emails, []), e) = j))
                 ELSE a END) END AS author_list)
    FROM (SELECT * EXCLUDE (w) FROM docs WHERE w = 1) AS dd
    LEFT JOIN supp ON dd.pmc IS NOT NULL AND dd.pmid = supp.s_pmid
)
SELECT id, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list, correspondence, classification, probability, pub_date, last_updated FROM new_docs
