-- Readable records cut into work lists of 1000 pmids in arrival order.
WITH readable AS (
    SELECT * EXCLUDE (corrupt_record, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, record_pos) AS rn
        FROM citation_records WHERE corrupt_record IS NULL
    ) WHERE rn = 1
),
numbered AS (SELECT pmid, row_number() OVER (ORDER BY source_file, record_pos) AS n FROM readable)
SELECT ((n - 1) // 1000)::BIGINT AS batch, count(*)::INTEGER AS n_rows, list(pmid ORDER BY n) AS pmids
FROM numbered GROUP BY 1
