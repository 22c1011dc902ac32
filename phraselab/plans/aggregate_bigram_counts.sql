-- Foreground and background count per phrase after cleaning and the default stop words. (DuckDB)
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
counts AS (
  SELECT key AS ngram, n,
         sum(CASE WHEN year = 1960 THEN match_count ELSE 0 END)::BIGINT AS fg,
         sum(CASE WHEN year <> 1960 THEN match_count ELSE 0 END)::BIGINT AS bg
  FROM keyed WHERE NOT list_has_any(t, ['i','the','to','and','a','an','of','it','you','that','in','my','is','was','for'])
  GROUP BY key, n)
SELECT ngram, fg, bg FROM counts WHERE n = 2
