-- Journal name and year per dated stored article.
WITH picked AS (
    SELECT *,
        CASE WHEN len(with_emails) > 0 THEN with_emails[-1] ELSE author_list[-1] END AS author,
        CASE WHEN len(with_emails) > 0 THEN with_emails[-1].emails[-1] END AS author_address,
        correspondence[-1] AS last_entry
    FROM (SELECT *, list_filter(author_list, lambda a: a.emails IS NOT NULL) AS with_emails FROM article_store)
),
contacts AS (
    SELECT *, author.fore_name AS authorName,
        CASE WHEN (author_address IS NULL OR author_address = '') AND coalesce(len(last_entry.emails), 0) > 0
             THEN last_entry.emails[-1] ELSE author_address END AS emailRecipientAddress,
        CASE WHEN coalesce(CASE WHEN journal.iso_abbreviation IS NOT NULL THEN journal.iso_abbreviation
                                ELSE journal.title END, '') = '' THEN strftime(pub_date, '%Y')
             ELSE (CASE WHEN journal.iso_abbreviation IS NOT NULL THEN journal.iso_abbreviation
                        ELSE journal.title END) || ', ' || strftime(pub_date, '%Y') END AS articleCitation
    FROM picked
)
SELECT id, articleCitation FROM contacts WHERE pub_date IS NOT NULL
