-- Listing rows naming data archives.
SELECT listed_at, name, facts FROM file_listing WHERE regexp_full_match(name, 'pubmed.+\.xml\.gz')
