-- Keys reached from several raw spellings. (DuckDB)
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
  WHERE len(t) > 0)
SELECT key AS ngram, count(DISTINCT raw) AS n_variants, list_sort(list(DISTINCT raw)) AS variants,
       count(*) AS rows
FROM keyed GROUP BY key HAVING count(DISTINCT raw) >= 2
