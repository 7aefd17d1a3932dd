-- Running totals at each hit of scoring the eligible records at 0.99, in arrival order.
WITH readable AS (
    SELECT * EXCLUDE (corrupt_record, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, record_pos) AS rn
        FROM citation_records WHERE corrupt_record IS NULL
    ) WHERE rn = 1
),
scored AS (SELECT source_file, record_pos, pmid, ((37 * TRY_CAST(pmid AS BIGINT) + coalesce(length(abstract), 0)) % 1000) / 1000.0 AS probability FROM readable WHERE author_list IS NOT NULL
      AND coalesce(list_contains(list_filter(publication_type_list, lambda t: t IS NOT NULL), 'D016428'), false)
      AND NOT coalesce(list_has_any(list_filter(publication_type_list, lambda t: t IS NOT NULL),
                                    ['D016420', 'D016454', 'D016440', 'D016441', 'D016425']), false)
      AND regexp_full_match(journal.pub_year, '[+-]?[0-9]+')
      AND TRY_CAST(journal.pub_year AS DECIMAL(38, 0)) >= 2021),
running AS (
    SELECT *,
        sum(CASE WHEN probability >= 0.99 THEN 1 ELSE 0 END) OVER w AS hits_so_far,
        count(*) OVER w AS tested_so_far,
        sum(CASE WHEN probability >= 0.99 THEN probability ELSE 0 END) OVER w AS hit_sum
    FROM scored
    WINDOW w AS (ORDER BY source_file, record_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT source_file, record_pos, pmid, probability, hits_so_far::BIGINT AS hits_so_far, tested_so_far,
    100.0 * hits_so_far / tested_so_far AS rate_pct, hit_sum / hits_so_far AS running_mean
FROM running WHERE probability >= 0.99
