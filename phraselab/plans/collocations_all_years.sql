-- Phraseness over all years together. (DuckDB)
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
counts AS (
  SELECT key AS ngram, n,
         sum(CASE WHEN year = 1960 THEN match_count ELSE 0 END)::BIGINT AS fg,
         sum(CASE WHEN year <> 1960 THEN match_count ELSE 0 END)::BIGINT AS bg
  FROM keyed WHERE NOT list_has_any(t, ['i','the','to','and','a','an','of','it','you','that','in','my','is','was','for'])
  GROUP BY key, n),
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
p AS (
  SELECT phrase, xy_fg + xy_bg AS total,
         (xy_fg + xy_bg + 1)::DOUBLE / (c2 + b2 + v2) AS p_xy,
         (x_fg + x_bg + 1)::DOUBLE / (c1 + b1 + v1) AS p_x,
         (y_fg + y_bg + 1)::DOUBLE / (c1 + b1 + v1) AS p_y
  FROM feat CROSS JOIN tot)
SELECT phrase, total::BIGINT AS total, p_xy * ln(p_xy / (p_x * p_y)) AS phraseness FROM p
