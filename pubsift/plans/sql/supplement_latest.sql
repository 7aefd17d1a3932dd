-- One contact record per pmid, the last to arrive.
SELECT source_file, record_pos, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list,
    correspondence
FROM (
    SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY source_file DESC, record_pos DESC) AS k
    FROM pmc_supplements
) WHERE k = 1
