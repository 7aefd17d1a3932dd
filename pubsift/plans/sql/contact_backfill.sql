-- The store after articles without a recipient address gained one from the contact records.
WITH supp AS (
    SELECT pmid AS s_pmid, author_list AS s_authors, correspondence AS s_correspondence FROM (
        SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY source_file DESC, record_pos DESC) AS k
        FROM pmc_supplements
    ) WHERE k = 1
),
joined AS (
    SELECT * REPLACE (
        CASE WHEN s_pmid IS NULL THEN correspondence
             ELSE coalesce(correspondence, []) || coalesce(s_correspondence, []) END AS correspondence,
        CASE WHEN s_pmid IS NULL THEN author_list ELSE list_transform(author_list, lambda a, i:
            CASE WHEN len(list_filter(coalesce(s_authors, []), lambda x: x.emails IS NOT NULL
                     AND x.fore_name IS NOT DISTINCT FROM a.fore_name AND x.last_name IS NOT DISTINCT FROM a.last_name)) > 0
                  AND NOT coalesce(list_bool_or(list_transform(list_slice(author_list, 1, i - 1),
                        lambda b: b.fore_name IS NOT DISTINCT FROM a.fore_name
                                  AND b.last_name IS NOT DISTINCT FROM a.last_name)), false)
                 THEN struct_update(a, emails := list_filter(flatten(list_reverse(list_transform(list_filter(coalesce(s_authors, []), lambda x: x.emails IS NOT NULL
                     AND x.fore_name IS NOT DISTINCT FROM a.fore_name AND x.last_name IS NOT DISTINCT FROM a.last_name), lambda x: x.emails))) || coalesce(a.emails, []),
                                                          lambda e, j: list_position(flatten(list_reverse(list_transform(list_filter(coalesce(s_authors, []), lambda x: x.emails IS NOT NULL
                     AND x.fore_name IS NOT DISTINCT FROM a.fore_name AND x.last_name IS NOT DISTINCT FROM a.last_name), lambda x: x.emails))) || coalesce(a.emails, []), e) = j))
                 ELSE a END) END AS author_list)
    FROM article_store LEFT JOIN supp ON article_store.pmc IS NOT NULL AND article_store.pmid = supp.s_pmid
),
before AS (
    SELECT *,
        CASE WHEN (author_address IS NULL OR author_address = '') AND coalesce(len(correspondence[-1].emails), 0) > 0
             THEN correspondence[-1].emails[-1] ELSE author_address END AS address
    FROM (
        SELECT *, CASE WHEN len(list_filter(author_list, lambda a: a.emails IS NOT NULL)) > 0
                       THEN list_filter(author_list, lambda a: a.emails IS NOT NULL)[-1].emails[-1] END AS author_address
        FROM article_store
    )
),
after AS (
    SELECT *,
        CASE WHEN (author_address IS NULL OR author_address = '') AND coalesce(len(correspondence[-1].emails), 0) > 0
             THEN correspondence[-1].emails[-1] ELSE author_address END AS address
    FROM (
        SELECT *, CASE WHEN len(list_filter(author_list, lambda a: a.emails IS NOT NULL)) > 0
                       THEN list_filter(author_list, lambda a: a.emails IS NOT NULL)[-1].emails[-1] END AS author_address
        FROM joined
    )
),
reached AS (
    SELECT after.* FROM after JOIN before USING (id) WHERE coalesce(before.address, '') = '' AND coalesce(after.address, '') <> ''
)
SELECT id, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list, correspondence, classification, probability, pub_date, last_updated FROM article_store WHERE id NOT IN (SELECT id FROM reached)
UNION ALL
SELECT id, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list, correspondence, classification, probability, pub_date, TIMESTAMPTZ '2027-01-03 00:00:00+00' FROM reached
