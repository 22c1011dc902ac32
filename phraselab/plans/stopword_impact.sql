-- Rows, keys and occurrences each default stop word removes. (DuckDB)
WITH src AS (
  SELECT 'unigram_rows' AS source_table, * FROM unigram_rows
  UNION ALL
  SELECT 'bigram_rows' AS source_table, * FROM bigram_rows),
keyed AS (
  SELECT source_table, ngram AS raw, t, array_to_string(t, ' ') AS key,
         CASE WHEN len(t) = 1 THEN 1 ELSE 2 END AS n,
         year, match_count, volume_count, source_file, loaded_at
  FROM (SELECT *, regexp_extract_all(ngram, '[^ \t\n\v\f\r]+') AS t FROM src
        WHERE ngram IS NOT NULL AND year IS NOT NULL AND match_count IS NOT NULL
          AND match_count >= 0)
  WHERE len(t) > 0),
sw AS (SELECT unnest(['i','the','to','and','a','an','of','it','you','that','in','my','is','was','for']) AS stopword),
hits AS (SELECT stopword, key, match_count FROM keyed, sw WHERE list_contains(t, stopword))
SELECT sw.stopword, count(h.key) AS rows, count(DISTINCT h.key) AS keys,
       coalesce(sum(h.match_count), 0)::BIGINT AS cnt
FROM sw LEFT JOIN hits h USING (stopword) GROUP BY sw.stopword
