-- The ledger with the latest listing's new archives added.
SELECT id, filename, facts FROM file_ledger
UNION ALL
SELECT DISTINCT ON (name) name AS id, name AS filename, facts FROM file_listing
WHERE listed_at = (SELECT max(listed_at) FROM file_listing)
  AND regexp_full_match(name, 'pubmed.+\.xml\.gz')
  AND name NOT IN (SELECT id FROM file_ledger)
