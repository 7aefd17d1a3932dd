-- Each stored article's author addresses, first occurrence kept.
WITH flat AS (
    SELECT id, flatten(list_transform(coalesce(author_list, []), lambda a: coalesce(a.emails, []))) AS l
    FROM article_store
)
SELECT id, list_filter(l, lambda x, i: list_position(l, x) = i) AS emails FROM flat
