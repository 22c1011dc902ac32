-- Distinct raw n-grams with tokens, key and token count. (DuckDB)
WITH src AS (
  SELECT 'unigram_rows' AS source_table, * FROM unigram_rows
  UNION ALL
  SELECT 'bigram_rows' AS source_table, * FROM bigram_rows)
SELECT ngram, t AS tokens, array_to_string(t, ' ') AS key, len(t)::INT AS n_tokens
FROM (SELECT DISTINCT ngram FROM src WHERE ngram IS NOT NULL),
     LATERAL (SELECT regexp_extract_all(ngram, '[^ \t\n\v\f\r]+') AS t)
