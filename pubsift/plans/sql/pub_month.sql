-- Month number of each readable record.
WITH readable AS (
    SELECT * EXCLUDE (corrupt_record, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, record_pos) AS rn
        FROM citation_records WHERE corrupt_record IS NULL
    ) WHERE rn = 1
)
SELECT source_file, record_pos, journal.pub_month AS pub_month,
    CASE WHEN regexp_full_match(journal.pub_month, '[+-]?[0-9]+') THEN TRY_CAST(journal.pub_month AS INTEGER)
         ELSE nullif(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
                                   journal.pub_month), 0) END AS month
FROM readable
