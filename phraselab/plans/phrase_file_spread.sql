-- Source files per phrase and the share of its largest file (DuckDB)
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
pf AS (SELECT key, source_file, sum(match_count) AS c FROM keyed
       WHERE n = 2 AND NOT list_has_any(t, ['i','the','to','and','a','an','of','it','you','that','in','my','is','was','for']) GROUP BY key, source_file)
SELECT key AS phrase, count(*) AS files, sum(c)::BIGINT AS total,
       CASE WHEN sum(c) <> 0 THEN max(c) / sum(c) END AS top_file_share
FROM pf GROUP BY key
