WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), numbered AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM worded
), shingles AS (
  SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
  FROM numbered
  WINDOW in_text AS (PARTITION BY doc_id ORDER BY word_no)
  QUALIFY word_no <= greatest(n_words - 2, 1)
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
  SELECT a, b
  FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
  JOIN sizes ours ON ours.doc_id = a JOIN sizes theirs ON theirs.doc_id = b
  WHERE 100 * common >= 85 * (ours.n_shingles + theirs.n_shingles - common)
), reachable AS (
  SELECT doc_id, doc_id AS other FROM sizes
  UNION
  SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
