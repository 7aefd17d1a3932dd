-- Hit statistics of scoring the eligible records at 0.99.
WITH readable AS (
    SELECT * EXCLUDE (corrupt_record, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, record_pos) AS rn
        FROM citation_records WHERE corrupt_record IS NULL
    ) WHERE rn = 1
),
scored AS (SELECT ((37 * TRY_CAST(pmid AS BIGINT) + coalesce(length(abstract), 0)) % 1000) / 1000.0 AS probability FROM readable WHERE author_list IS NOT NULL
      AND coalesce(list_contains(list_filter(publication_type_list, lambda t: t IS NOT NULL), 'D016428'), false)
      AND NOT coalesce(list_has_any(list_filter(publication_type_list, lambda t: t IS NOT NULL),
                                    ['D016420', 'D016454', 'D016440', 'D016441', 'D016425']), false)
      AND regexp_full_match(journal.pub_year, '[+-]?[0-9]+')
      AND TRY_CAST(journal.pub_year AS DECIMAL(38, 0)) >= 2021)
SELECT count(*) AS tested,
    count(*) FILTER (WHERE probability >= 0.99) AS hits,
    CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE probability >= 0.99) / count(*) END AS hit_rate_pct,
    avg(probability) FILTER (WHERE probability >= 0.99) AS mean_hit_probability
FROM scored
