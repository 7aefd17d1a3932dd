-- Data-archive listing rows in ledger shape.
SELECT listed_at, name AS id, name AS filename, facts FROM file_listing
WHERE regexp_full_match(name, 'pubmed.+\.xml\.gz')
