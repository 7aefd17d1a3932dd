-- Addresses written in each author's affiliations.
WITH readable AS (
    SELECT * EXCLUDE (corrupt_record, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, record_pos) AS rn
        FROM citation_records WHERE corrupt_record IS NULL
    ) WHERE rn = 1
),
authors AS (
    SELECT source_file, record_pos, unnest(author_list) AS a, generate_subscripts(author_list, 1) AS author_pos
    FROM readable
),
found AS (
    SELECT source_file, record_pos, author_pos::INTEGER AS author_pos,
        list_transform(
            flatten(list_transform(coalesce(a.affiliations, []),
                                   lambda t: regexp_extract_all(t, '(\S*@\S*)', 1))),
            lambda e: regexp_replace(e, '\.$', '')) AS emails
    FROM authors
)
SELECT * FROM found WHERE len(emails) > 0
