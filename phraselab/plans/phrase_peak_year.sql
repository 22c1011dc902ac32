-- Each phrase's year of largest share of all phrase occurrences. (DuckDB)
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
kc AS (SELECT key, year, sum(match_count) AS cnt FROM keyed
       WHERE n = 2 AND NOT list_has_any(t, ['i','the','to','and','a','an','of','it','you','that','in','my','is','was','for']) GROUP BY key, year),
sh AS (SELECT key, year, CASE WHEN sum(cnt) OVER (PARTITION BY year) <> 0
                          THEN cnt / sum(cnt) OVER (PARTITION BY year) ELSE 0.0 END AS share FROM kc)
SELECT key AS phrase, arg_max(year, (share, -year)) AS peak_year, max(share) AS peak_share
FROM sh GROUP BY key
