-- Every message of the feed once (DuckDB)
WITH firsts AS (SELECT DISTINCT ON (delta_id) * FROM count_deltas)
SELECT delta_id, ngram, year, delta, producer, event_time::TIMESTAMP AS event_time FROM firsts
