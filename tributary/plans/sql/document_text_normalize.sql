SELECT doc_id, regexp_replace(text, '\n{2,}', chr(10), 'g') AS text,
       CAST(length(regexp_replace(text, '\n{2,}', chr(10), 'g')) AS INTEGER) AS n_chars
FROM documents
