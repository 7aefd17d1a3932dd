-- Unparsable records, one per arrival position.
SELECT DISTINCT source_file, record_pos, corrupt_record FROM citation_records WHERE corrupt_record IS NOT NULL
