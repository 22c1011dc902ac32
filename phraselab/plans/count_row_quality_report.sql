-- Per table and file: invalid rows, repeats and late rows. (DuckDB)
WITH src AS (
  SELECT 'unigram_rows' AS source_table, * FROM unigram_rows
  UNION ALL
  SELECT 'bigram_rows' AS source_table, * FROM bigram_rows),
r AS (
  SELECT *, CASE WHEN ngram IS NULL THEN 'null_ngram'
                 WHEN len(regexp_extract_all(ngram, '[^ \t\n\v\f\r]+')) = 0 THEN 'empty_ngram'
                 WHEN year IS NULL THEN 'null_year'
                 WHEN match_count IS NULL THEN 'null_count'
                 WHEN match_count < 0 THEN 'negative_count' END AS reason,
         min(loaded_at) OVER (PARTITION BY source_table, source_file) AS first_load
  FROM src),
base AS (
  SELECT source_table, source_file, count(*) AS rows,
         count(*) FILTER (reason = 'null_ngram') AS null_ngram,
         count(*) FILTER (reason = 'empty_ngram') AS empty_ngram,
         count(*) FILTER (reason = 'null_year') AS null_year,
         count(*) FILTER (reason = 'null_count') AS null_count,
         count(*) FILTER (reason = 'negative_count') AS negative_count,
         count(*) FILTER (loaded_at > first_load + INTERVAL 24 HOURS) AS late
  FROM r GROUP BY 1, 2),
rep AS (
  SELECT source_table, source_file, sum(c - 1)::BIGINT AS repeats
  FROM (SELECT source_table, source_file, count(*) AS c FROM src
        GROUP BY source_table, ngram, year, match_count, volume_count, source_file, loaded_at)
  GROUP BY 1, 2)
SELECT b.source_table, b.source_file, rows, null_ngram, empty_ngram, null_year, null_count,
       negative_count, coalesce(repeats, 0)::BIGINT AS repeats, late
FROM base b LEFT JOIN rep USING (source_table, source_file)
