-- What each distinct score would select as a threshold, and its agreement with the labels.
WITH current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY source_file DESC, record_pos DESC) AS k
        FROM citation_records WHERE corrupt_record IS NULL AND pmid IS NOT NULL
    ) WHERE k = 1
),
scored AS (
    SELECT pmid, ((37 * TRY_CAST(pmid AS BIGINT) + coalesce(length(abstract), 0)) % 1000) / 1000.0 AS p FROM current
    WHERE author_list IS NOT NULL
      AND coalesce(list_contains(list_filter(publication_type_list, lambda t: t IS NOT NULL), 'D016428'), false)
      AND NOT coalesce(list_has_any(list_filter(publication_type_list, lambda t: t IS NOT NULL),
                                    ['D016420', 'D016454', 'D016440', 'D016441', 'D016425']), false)
      AND regexp_full_match(journal.pub_year, '[+-]?[0-9]+')
      AND TRY_CAST(journal.pub_year AS DECIMAL(38, 0)) >= 2021
),
agreed AS (
    SELECT pmid, min(relevant) AS label FROM relevance_labels GROUP BY pmid HAVING count(DISTINCT relevant) = 1
),
judged AS (SELECT p, label FROM scored LEFT JOIN agreed USING (pmid)),
counts AS (
    SELECT t.p AS threshold, count(*) AS selected, count(label) AS labelled, count(*) FILTER (label = 1) AS relevant
    FROM (SELECT DISTINCT p FROM judged) t JOIN judged j ON j.p >= t.p GROUP BY t.p
)
SELECT threshold, selected, labelled, relevant, relevant / nullif(labelled, 0) AS precision,
    relevant / nullif((SELECT count(*) FROM judged WHERE label = 1), 0) AS recall
FROM counts
