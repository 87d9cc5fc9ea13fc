-- Every run of characters between ASCII white space, with its place from 0.
SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
