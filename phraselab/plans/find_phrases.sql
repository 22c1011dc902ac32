-- Scores of every phrase, 1960 foreground against all other years (DuckDB).
WITH src AS (
  SELECT ngram, year, match_count FROM unigram_rows
  UNION ALL
  SELECT ngram, year, match_count FROM bigram_rows),
tok AS (
  SELECT regexp_extract_all(ngram, '[^ \t\n\v\f\r]+') AS t, year, match_count
  FROM src
  WHERE ngram IS NOT NULL AND year IS NOT NULL AND match_count IS NOT NULL AND match_count >= 0),
counts AS (
  SELECT array_to_string(t, ' ') AS ngram,
         CASE WHEN len(t) = 1 THEN 1 ELSE 2 END AS n,
         sum(CASE WHEN year = 1960 THEN match_count ELSE 0 END)::BIGINT AS fg,
         sum(CASE WHEN year <> 1960 THEN match_count ELSE 0 END)::BIGINT AS bg
  FROM tok
  WHERE len(t) > 0
    AND NOT list_has_any(t, ['i','the','to','and','a','an','of','it','you','that','in','my','is','was','for'])
  GROUP BY 1, 2),
tot AS (
  SELECT count(*) FILTER (n = 1) AS v1, coalesce(sum(fg) FILTER (n = 1), 0)::BIGINT AS c1,
         coalesce(sum(bg) FILTER (n = 1), 0)::BIGINT AS b1,
         count(*) FILTER (n = 2) AS v2, coalesce(sum(fg) FILTER (n = 2), 0)::BIGINT AS c2,
         coalesce(sum(bg) FILTER (n = 2), 0)::BIGINT AS b2
  FROM counts),
prob AS (
  SELECT b.ngram AS phrase,
         (b.fg + 1)::DOUBLE / (c2 + v2) AS p_fg_xy,
         (b.bg + 1)::DOUBLE / (b2 + v2) AS p_bg_xy,
         (coalesce(x.fg, 0) + 1)::DOUBLE / (c1 + v1) AS p_fg_x,
         (coalesce(y.fg, 0) + 1)::DOUBLE / (c1 + v1) AS p_fg_y
  FROM (SELECT * FROM counts WHERE n = 2) b
  LEFT JOIN (SELECT * FROM counts WHERE n = 1) x ON x.ngram = split_part(b.ngram, ' ', 1)
  LEFT JOIN (SELECT * FROM counts WHERE n = 1) y ON y.ngram = split_part(b.ngram, ' ', 2)
  CROSS JOIN tot),
kl AS (
  SELECT phrase,
         p_fg_xy * ln(p_fg_xy / (p_fg_x * p_fg_y)) AS phraseness,
         p_fg_xy * ln(p_fg_xy / p_bg_xy) AS informativeness
  FROM prob)
SELECT phrase, phraseness + informativeness AS score, phraseness, informativeness FROM kl
