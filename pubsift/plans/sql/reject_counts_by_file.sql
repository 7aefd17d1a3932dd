-- Records, rejects and readable records per archive.
WITH distinct_rows AS (
    SELECT source_file, record_pos, max(CASE WHEN corrupt_record IS NOT NULL THEN 1 ELSE 0 END) AS bad
    FROM citation_records GROUP BY source_file, record_pos
)
SELECT source_file, count(*) AS records, sum(bad)::BIGINT AS rejects, (count(*) - sum(bad))::BIGINT AS readable
FROM distinct_rows GROUP BY source_file
