-- Landed rows that are journal articles of no excluded kind.
SELECT * FROM citation_records
WHERE coalesce(list_contains(list_filter(publication_type_list, lambda t: t IS NOT NULL), 'D016428'), false)
  AND NOT coalesce(list_has_any(list_filter(publication_type_list, lambda t: t IS NOT NULL),
                                ['D016420', 'D016454', 'D016440', 'D016441', 'D016425']), false)
