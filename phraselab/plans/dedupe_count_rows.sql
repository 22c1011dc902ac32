-- Distinct phrase count rows with their number of copies. (DuckDB)
SELECT ngram, year, match_count, volume_count, source_file, loaded_at::TIMESTAMP AS loaded_at, count(*) AS copies
FROM bigram_rows GROUP BY ALL
