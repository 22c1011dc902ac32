-- Words shared, lost and gained between each two decades. (DuckDB)
WITH src AS (SELECT * FROM unigram_rows UNION ALL SELECT * FROM bigram_rows),
keyed AS (
  SELECT regexp_extract_all(ngram, '[^ \t\n\v\f\r]+') AS t, year, match_count FROM src
  WHERE ngram IS NOT NULL AND year BETWEEN 1800 AND 2009 AND match_count > 0),
words AS (
  SELECT DISTINCT t[1] AS word, year - year % 10 AS decade FROM keyed
  WHERE len(t) = 1 AND t[1] NOT IN ('i','the','to','and','a','an','of','it','you','that','in','my','is','was','for')),
decades AS (SELECT unnest(range(1800, 2001, 10))::INT AS d),
sizes AS (SELECT d, count(word) AS n FROM decades LEFT JOIN words ON decade = d GROUP BY d),
both_ AS (
  SELECT a.decade AS earlier, b.decade AS later, count(*) AS n
  FROM words a JOIN words b ON a.word = b.word AND a.decade < b.decade GROUP BY ALL)
SELECT a.d AS earlier, b.d AS later, coalesce(s.n, 0) AS shared, a.n - coalesce(s.n, 0) AS lost, b.n - coalesce(s.n, 0) AS gained
FROM sizes a JOIN sizes b ON a.d < b.d LEFT JOIN both_ s ON s.earlier = a.d AND s.later = b.d
