-- Merged author lists of stored documents matched to a contact record.
WITH supp AS (
    SELECT pmid AS s_pmid, author_list AS s_authors, correspondence AS s_correspondence FROM (
        SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY source_file DESC, record_pos DESC) AS k
        FROM pmc_supplements
    ) WHERE k = 1
)
SELECT id, list_transform(author_list, lambda a, i:
            CASE WHEN len(list_filter(coalesce(s_authors, []), lambda x: x.emails IS NOT NULL
                     AND x.fore_name IS NOT DISTINCT FROM a.fore_name AND x.last_name IS NOT DISTINCT FROM a.last_name)) > 0
                  AND NOT coalesce(list_bool_or(list_transform(list_slice(author_list, 1, i - 1),
                        lambda b: b.fore_name IS NOT DISTINCT FROM a.fore_name
                                  AND b.last_name IS NOT DISTINCT FROM a.last_name)), false)
                 THEN struct_update(a, emails := list_filter(flatten(list_reverse(list_transform(list_filter(coalesce(s_authors, []), lambda x: x.emails IS NOT NULL
                     AND x.fore_name IS NOT DISTINCT FROM a.fore_name AND x.last_name IS NOT DISTINCT FROM a.last_name), lambda x: x.emails))) || coalesce(a.emails, []),
                                                          lambda e, j: list_position(flatten(list_reverse(list_transform(list_filter(coalesce(s_authors, []), lambda x: x.emails IS NOT NULL
                     AND x.fore_name IS NOT DISTINCT FROM a.fore_name AND x.last_name IS NOT DISTINCT FROM a.last_name), lambda x: x.emails))) || coalesce(a.emails, []), e) = j))
                 ELSE a END) AS author_list
FROM article_store JOIN supp ON article_store.pmc IS NOT NULL AND article_store.pmid = supp.s_pmid
