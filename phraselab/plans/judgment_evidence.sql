-- Each judgment with its phrase's counts as loaded at the time, and as loaded now. (DuckDB)
WITH src AS (SELECT * FROM unigram_rows UNION ALL SELECT * FROM bigram_rows),
keyed AS (
  SELECT array_to_string(regexp_extract_all(ngram, '[^ \t\n\v\f\r]+'), ' ') AS key, year, match_count, loaded_at FROM src
  WHERE ngram IS NOT NULL AND year IS NOT NULL AND match_count >= 0),
counts AS (SELECT key, year, loaded_at, sum(match_count) AS n FROM keyed WHERE key <> '' GROUP BY ALL),
judged AS (
  SELECT judgment_id, array_to_string(regexp_extract_all(phrase, '[^ \t\n\v\f\r]+'), ' ') AS phrase, fg_year, judged_at
  FROM phrase_judgments)
SELECT judgment_id, phrase, fg_year, judged_at,
       coalesce(sum(n) FILTER (year = fg_year AND loaded_at <= judged_at), 0)::BIGINT AS fg_then,
       coalesce(sum(n) FILTER (year <> fg_year AND loaded_at <= judged_at), 0)::BIGINT AS bg_then,
       coalesce(sum(n) FILTER (year = fg_year), 0)::BIGINT AS fg_now,
       coalesce(sum(n) FILTER (year <> fg_year), 0)::BIGINT AS bg_now
FROM judged LEFT JOIN counts ON key = phrase
GROUP BY ALL
