-- Every document with its words, unchanged and with A to Z in lower case.
SELECT doc_id, source, coalesce(text, '') AS body,
       regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
       [translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR word IN words] AS lower_words
FROM documents
