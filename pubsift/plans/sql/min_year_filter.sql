-- Landed rows published in 2021 or later.
SELECT * FROM citation_records
WHERE regexp_full_match(journal.pub_year, '[+-]?[0-9]+') AND TRY_CAST(journal.pub_year AS DECIMAL(38, 0)) >= 2021
