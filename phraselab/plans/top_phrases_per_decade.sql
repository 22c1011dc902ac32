-- The ten best phrases of each decade 1800s to 2000s (DuckDB)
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
base AS (SELECT key AS ngram, n, year - (((year % 10) + 10) % 10) AS lab, match_count FROM keyed
         WHERE NOT list_has_any(t, ['i','the','to','and','a','an','of','it','you','that','in','my','is','was','for'])),
labels AS (SELECT unnest(range(1800, 2001, 10)) AS label),
allc AS (SELECT ngram, n, sum(match_count) AS total FROM base GROUP BY 1, 2),
fgc AS (SELECT ngram, lab AS label, sum(match_count) AS fg FROM base
        WHERE lab IN (SELECT label FROM labels) GROUP BY 1, 2),
counts AS (
  SELECT a.ngram, a.n, l.label, coalesce(f.fg, 0) AS fg, a.total - coalesce(f.fg, 0) AS bg
  FROM allc a CROSS JOIN labels l LEFT JOIN fgc f ON f.ngram = a.ngram AND f.label = l.label),
tot AS (
  SELECT label, count(*) FILTER (n = 1) AS v1, coalesce(sum(fg) FILTER (n = 1), 0) AS c1,
         count(*) FILTER (n = 2) AS v2, coalesce(sum(fg) FILTER (n = 2), 0) AS c2,
         coalesce(sum(bg) FILTER (n = 2), 0) AS b2
  FROM counts GROUP BY label),
prob AS (
  SELECT b.label, b.ngram AS phrase,
         (b.fg + 1)::DOUBLE / (c2 + v2) AS p_fg_xy, (b.bg + 1)::DOUBLE / (b2 + v2) AS p_bg_xy,
         (coalesce(x.fg, 0) + 1)::DOUBLE / (c1 + v1) AS p_fg_x,
         (coalesce(y.fg, 0) + 1)::DOUBLE / (c1 + v1) AS p_fg_y
  FROM (SELECT * FROM counts WHERE n = 2) b
  JOIN tot USING (label)
  LEFT JOIN (SELECT * FROM counts WHERE n = 1) x
         ON x.ngram = split_part(b.ngram, ' ', 1) AND x.label = b.label
  LEFT JOIN (SELECT * FROM counts WHERE n = 1) y
         ON y.ngram = split_part(b.ngram, ' ', 2) AND y.label = b.label),
scores AS (
  SELECT label, phrase, p_fg_xy * ln(p_fg_xy / (p_fg_x * p_fg_y)) + p_fg_xy * ln(p_fg_xy / p_bg_xy) AS score
  FROM prob),
ranked AS (
  SELECT label, (row_number() OVER (PARTITION BY label ORDER BY score DESC, phrase))::INT AS rank,
         phrase, score FROM scores)
SELECT label::INT AS decade, rank, phrase, score FROM ranked WHERE rank <= 10
