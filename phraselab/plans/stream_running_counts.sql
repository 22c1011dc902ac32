-- Foreground and background counts per key over the deduplicated feed (DuckDB)
WITH firsts AS (SELECT DISTINCT ON (delta_id) * FROM count_deltas),
v AS (SELECT regexp_extract_all(ngram, '[^ \t\n\v\f\r]+') AS t, year, delta FROM firsts
      WHERE ngram IS NOT NULL AND year IS NOT NULL),
running AS (
  SELECT array_to_string(t, ' ') AS ngram, CASE WHEN len(t) = 1 THEN 1 ELSE 2 END AS n,
         sum(CASE WHEN year = 1960 THEN delta ELSE 0 END)::BIGINT AS fg,
         sum(CASE WHEN year <> 1960 THEN delta ELSE 0 END)::BIGINT AS bg, t
  FROM v WHERE len(t) > 0 GROUP BY 1, 2, t)
SELECT ngram, n::INT AS n, fg, bg FROM running
