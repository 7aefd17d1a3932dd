-- Per author address: the smallest address of the person it belongs to, and how many that person has.
WITH RECURSIVE lists AS (
    SELECT author_list FROM citation_records UNION ALL SELECT author_list FROM pmc_supplements
    UNION ALL SELECT author_list FROM article_store
),
entries AS (
    SELECT row_number() OVER () AS entry, emails FROM (
        SELECT DISTINCT list_sort(list_distinct(list_filter(author.emails, lambda e: e <> ''))) AS emails
        FROM (SELECT unnest(author_list) AS author FROM lists)
    ) WHERE len(emails) > 0
),
held AS (SELECT entry, unnest(emails) AS address FROM entries),
folded AS (
    SELECT DISTINCT entry, address,
        translate(address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS node FROM held
),
links AS (SELECT DISTINCT a.node AS a, b.node AS b FROM folded a JOIN folded b USING (entry)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
spelled AS (SELECT DISTINCT address, node FROM folded)
SELECT s.address, min(other.address) AS person, count(*) AS addresses
FROM spelled s JOIN reached r ON r.a = s.node JOIN spelled other ON other.node = r.b
GROUP BY s.address
