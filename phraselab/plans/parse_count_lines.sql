-- Typed rows of the valid raw count lines. (DuckDB)
WITH fields AS (
  SELECT file, line_no, line,
         string_split(regexp_replace(line, '^\x{FEFF}', ''), chr(9)) AS f
  FROM count_lines),
chk AS (
  SELECT *, f[1] AS ngram,
         regexp_replace(f[2], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS y,
         regexp_replace(f[3], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS c
  FROM fields),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS year,
            CASE WHEN regexp_full_match(c, '[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS cnt
  FROM chk),
judged AS (
  SELECT *, CASE WHEN len(f) < 3 THEN 'too_few_fields'
                 WHEN len(regexp_extract_all(ngram, '[^ \t\n\v\f\r]+')) = 0 THEN 'empty_ngram'
                 WHEN year IS NULL THEN 'bad_year'
                 WHEN cnt IS NULL THEN 'bad_count' END AS reason
  FROM typed)
SELECT file, line_no, ngram, year, cnt FROM judged WHERE reason IS NULL
