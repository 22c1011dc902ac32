-- Precision at 10, 50, 100 and average precision against the judges (DuckDB)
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
prob AS (
  SELECT phrase, (xy_fg + 1)::DOUBLE / (c2 + v2) AS p_fg_xy,
         (x_fg + 1)::DOUBLE / (c1 + v1) AS p_fg_x, (y_fg + 1)::DOUBLE / (c1 + v1) AS p_fg_y,
         (xy_bg + 1)::DOUBLE / (b2 + v2) AS p_bg_xy
  FROM feat CROSS JOIN tot),
kl AS (
  SELECT phrase, p_fg_xy * ln(p_fg_xy / (p_fg_x * p_fg_y)) AS phraseness,
         p_fg_xy * ln(p_fg_xy / p_bg_xy) AS informativeness FROM prob),
scores AS (
  SELECT phrase, phraseness + informativeness AS score, phraseness, informativeness FROM kl),
jkeyed AS (
  SELECT array_to_string(regexp_extract_all(phrase, '[^ \t\n\v\f\r]+'), ' ') AS phrase,
         fg_year, judge, is_keyphrase, judged_at, judgment_id
  FROM phrase_judgments WHERE is_keyphrase IS NOT NULL),
latest AS (
  SELECT phrase, fg_year, judge, arg_max(is_keyphrase, (judged_at, judgment_id)) AS label
  FROM jkeyed GROUP BY phrase, fg_year, judge),
agree AS (
  SELECT phrase, fg_year, count(*) AS judges, count(*) FILTER (label) AS positives,
         count(*) FILTER (NOT label) AS negatives,
         CASE WHEN count(*) FILTER (label) > count(*) FILTER (NOT label) THEN true
              WHEN count(*) FILTER (label) < count(*) FILTER (NOT label) THEN false END AS majority
  FROM latest GROUP BY phrase, fg_year),
judged AS (
  SELECT a.phrase, a.majority::INT AS y, s.score FROM agree a JOIN scores s USING (phrase)
  WHERE a.fg_year = 1960 AND a.majority IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY score DESC, phrase) AS pos,
         sum(y) OVER (ORDER BY score DESC, phrase ROWS UNBOUNDED PRECEDING) AS run_y
  FROM judged),
m AS (SELECT count(*) AS m, coalesce(sum(y), 0) AS p FROM ranked)
SELECT 'precision_at_10' AS metric, (SELECT sum(y) FILTER (pos <= 10) FROM ranked)::DOUBLE / least(10, m) AS value, m AS phrases FROM m
UNION ALL
SELECT 'precision_at_50', (SELECT sum(y) FILTER (pos <= 50) FROM ranked)::DOUBLE / least(50, m), m FROM m
UNION ALL
SELECT 'precision_at_100', (SELECT sum(y) FILTER (pos <= 100) FROM ranked)::DOUBLE / least(100, m), m FROM m
UNION ALL
SELECT 'average_precision', CASE WHEN p = 0 THEN 0.0 ELSE (SELECT sum(run_y::DOUBLE / pos) FILTER (y = 1) FROM ranked) / p END, m FROM m
