-- Readable records with a year but no valid publication date.
WITH readable AS (
    SELECT * EXCLUDE (corrupt_record, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, record_pos) AS rn
        FROM citation_records WHERE corrupt_record IS NULL
    ) WHERE rn = 1
),
parts AS (SELECT *, CASE WHEN regexp_full_match(journal.pub_year, '[+-]?[0-9]+') THEN TRY_CAST(journal.pub_year AS INTEGER) END AS y,
        CASE WHEN journal.pub_month IS NULL THEN 1
             WHEN regexp_full_match(journal.pub_month, '[+-]?[0-9]+') THEN TRY_CAST(journal.pub_month AS INTEGER)
             ELSE nullif(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
                                       journal.pub_month), 0) END AS m,
        CASE WHEN journal.pub_day IS NULL THEN 1
             WHEN regexp_full_match(journal.pub_day, '[+-]?[0-9]+') THEN TRY_CAST(journal.pub_day AS INTEGER) END AS d FROM readable)
SELECT source_file, record_pos, pmid, journal.pub_year AS pub_year, journal.pub_month AS pub_month,
    journal.pub_day AS pub_day
FROM parts
WHERE journal.pub_year IS NOT NULL AND (CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
             THEN try_strptime(printf('%04d-%02d-%02d', y, m, d), '%Y-%m-%d') END) IS NULL
