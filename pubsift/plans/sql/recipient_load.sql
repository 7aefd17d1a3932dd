-- Stored articles per recipient address, and the newest publication date among them.
WITH picked AS (
    SELECT *,
        CASE WHEN len(with_emails) > 0 THEN with_emails[-1].emails[-1] END AS author_address,
        correspondence[-1] AS last_entry
    FROM (SELECT *, list_filter(author_list, lambda a: a.emails IS NOT NULL) AS with_emails FROM article_store)
),
contacts AS (
    SELECT *,
        CASE WHEN (author_address IS NULL OR author_address = '') AND coalesce(len(last_entry.emails), 0) > 0
             THEN last_entry.emails[-1] ELSE author_address END AS emailRecipientAddress
    FROM picked
)
SELECT emailRecipientAddress, count(*) AS articles, max(pub_date) AS newest_pub_date
FROM contacts WHERE emailRecipientAddress IS NOT NULL
GROUP BY emailRecipientAddress
