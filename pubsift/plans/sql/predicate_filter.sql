-- Stored rows with probability of at least 0.995.
SELECT id, pmid, pmc, doi, title, abstract, author_list, journal, publication_type_list, correspondence, classification, probability, pub_date, last_updated FROM article_store WHERE probability >= 0.995
