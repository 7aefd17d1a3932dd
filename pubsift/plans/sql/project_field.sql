-- The pmid of every landed row.
SELECT pmid FROM citation_records
