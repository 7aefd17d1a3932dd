-- Every data archive named by a listing, the ledger or the corpus, reconciled.
WITH names AS (
    SELECT name FROM file_listing UNION SELECT id FROM file_ledger UNION SELECT source_file FROM citation_records
)
SELECT name,
    name IN (SELECT name FROM file_listing WHERE listed_at = (SELECT max(listed_at) FROM file_listing)) AS listed,
    name IN (SELECT id FROM file_ledger) AS handled,
    (SELECT count(DISTINCT record_pos) FROM citation_records WHERE source_file = name AND corrupt_record IS NULL) AS readable,
    (SELECT count(DISTINCT record_pos) FROM citation_records WHERE source_file = name AND corrupt_record IS NOT NULL) AS unreadable,
    (SELECT bool_or(s.facts['size'] <> l.facts['size']) FROM file_listing s JOIN file_ledger l ON l.id = s.name
     WHERE s.name = names.name) AS size_changed
FROM names WHERE regexp_full_match(name, 'pubmed.+\.xml\.gz')
