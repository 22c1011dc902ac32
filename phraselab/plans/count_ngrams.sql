-- Per-year word and two-word phrase counts of the documents (DuckDB)
WITH seg AS (
  SELECT 1960 + 10 * (CAST(right(regexp_extract(source, '^src([0-9]+)$', 1), 2) AS INT) % 4) AS year,
         unnest(regexp_split_to_array(lower(text), '[^\p{L} ]+')) AS s
  FROM documents
  WHERE text IS NOT NULL AND regexp_full_match(source, 'src[0-9]+')),
tok AS (SELECT year, regexp_extract_all(s, '\p{L}+') AS t FROM seg),
occ AS (
  SELECT year, unnest(t) AS ngram FROM tok
  UNION ALL
  SELECT year, unnest([t[i] || ' ' || t[i + 1] FOR i IN range(1, len(t))]) FROM tok),
raw AS (SELECT ngram, year, count(*) AS cnt FROM occ GROUP BY ngram, year)
SELECT ngram, year::INT AS year, cnt FROM raw
