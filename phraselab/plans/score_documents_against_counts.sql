-- Phrases of all documents scored against the published counts. (DuckDB)
WITH seg AS (
  SELECT unnest(regexp_split_to_array(lower(text), '[^\p{L} ]+')) AS s FROM documents WHERE text IS NOT NULL),
tok AS (SELECT regexp_extract_all(s, '\p{L}+') AS t FROM seg),
own AS (
  SELECT unnest(t) AS ngram FROM tok
  UNION ALL
  SELECT unnest([t[i] || ' ' || t[i + 1] FOR i IN range(1, len(t))]) FROM tok),
general AS (
  SELECT regexp_extract_all(lower(ngram), '[^ \t\n\v\f\r]+') AS t, match_count
  FROM (SELECT ngram, year, match_count FROM unigram_rows UNION ALL SELECT ngram, year, match_count FROM bigram_rows)
  WHERE ngram IS NOT NULL AND year IS NOT NULL AND match_count >= 0),
both_sides AS (
  SELECT ngram, 1 AS fg, 0 AS bg FROM own
  UNION ALL
  SELECT array_to_string(t, ' '), 0, match_count FROM general WHERE len(t) > 0),
counts AS (
  SELECT ngram, CASE WHEN contains(ngram, ' ') THEN 2 ELSE 1 END AS n, sum(fg)::BIGINT AS fg, sum(bg)::BIGINT AS bg
  FROM both_sides
  WHERE NOT list_has_any(string_split(ngram, ' '), ['i','the','to','and','a','an','of','it','you','that','in','my','is','was','for'])
  GROUP BY ngram),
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
  SELECT phrase, xy_fg, xy_bg, (xy_fg + 1)::DOUBLE / (c2 + v2) AS p_fg_xy,
         (x_fg + 1)::DOUBLE / (c1 + v1) AS p_fg_x, (y_fg + 1)::DOUBLE / (c1 + v1) AS p_fg_y,
         (xy_bg + 1)::DOUBLE / (b2 + v2) AS p_bg_xy
  FROM feat CROSS JOIN tot),
kl AS (
  SELECT phrase, xy_fg, xy_bg, p_fg_xy * ln(p_fg_xy / (p_fg_x * p_fg_y)) AS phraseness,
         p_fg_xy * ln(p_fg_xy / p_bg_xy) AS informativeness FROM prob)
SELECT phrase, xy_fg AS fg, xy_bg AS bg, phraseness + informativeness AS score, phraseness, informativeness FROM kl
