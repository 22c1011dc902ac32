-- Phrase scores over the streamed counts (DuckDB)
WITH firsts AS (SELECT DISTINCT ON (delta_id) * FROM count_deltas),
v AS (SELECT regexp_extract_all(ngram, '[^ \t\n\v\f\r]+') AS t, year, delta FROM firsts
      WHERE ngram IS NOT NULL AND year IS NOT NULL),
running AS (
  SELECT array_to_string(t, ' ') AS ngram, CASE WHEN len(t) = 1 THEN 1 ELSE 2 END AS n,
         sum(CASE WHEN year = 1960 THEN delta ELSE 0 END)::BIGINT AS fg,
         sum(CASE WHEN year <> 1960 THEN delta ELSE 0 END)::BIGINT AS bg, t
  FROM v WHERE len(t) > 0 GROUP BY 1, 2, t),
counts AS (SELECT ngram, n, fg, bg FROM running
           WHERE NOT list_has_any(t, ['i','the','to','and','a','an','of','it','you','that','in','my','is','was','for']) AND fg >= 0 AND bg >= 0),
tot AS (
  SELECT count(*) FILTER (n = 1) AS v1, coalesce(sum(fg) FILTER (n = 1), 0)::BIGINT AS c1,
         coalesce(sum(bg) FILTER (n = 1), 0)::BIGINT AS b1,
         count(*) FILTER (n = 2) AS v2, coalesce(sum(fg) FILTER (n = 2), 0)::BIGINT AS c2,
         coalesce(sum(bg) FILTER (n = 2), 0)::BIGINT AS b2
  FROM counts),
feat AS (
  SELECT b.ngram AS phrase, b.fg AS xy_fg, b.bg AS xy_bg,
         coalesce(x.fg, 0)::BIGINT AS x_fg, coalesce(x.bg, 0)::BIGINT AS x_bg,
         coalesce(y.fg, 0)::BIGINT AS y_fg, coalesce(y.bg, 0)::BIGINT AS y_bg
  FROM (SELECT * FROM counts WHERE n = 2) b
  LEFT JOIN (SELECT * FROM counts WHERE n = 1) x ON x.ngram = split_part(b.ngram, ' ', 1)
  LEFT JOIN (SELECT * FROM counts WHERE n = 1) y ON y.ngram = split_part(b.ngram, ' ', 2)),
prob AS (
  SELECT phrase, (xy_fg + 1)::DOUBLE / (c2 + v2) AS p_fg_xy,
         (x_fg + 1)::DOUBLE / (c1 + v1) AS p_fg_x, (y_fg + 1)::DOUBLE / (c1 + v1) AS p_fg_y,
         (xy_bg + 1)::DOUBLE / (b2 + v2) AS p_bg_xy
  FROM feat CROSS JOIN tot),
kl AS (
  SELECT phrase, p_fg_xy * ln(p_fg_xy / (p_fg_x * p_fg_y)) AS phraseness,
         p_fg_xy * ln(p_fg_xy / p_bg_xy) AS informativeness FROM prob),
scores AS (
  SELECT phrase, phraseness + informativeness AS score, phraseness, informativeness FROM kl)
SELECT * FROM scores
