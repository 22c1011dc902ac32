-- Yearly share of every key among the keys of its class. (DuckDB)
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
kc AS (SELECT key, year, n, sum(match_count)::BIGINT AS cnt FROM keyed GROUP BY key, year, n)
SELECT key AS ngram, year, n::INT AS n, cnt,
       CASE WHEN sum(cnt) OVER (PARTITION BY year, n) <> 0
            THEN cnt / sum(cnt) OVER (PARTITION BY year, n) END AS share
FROM kc
