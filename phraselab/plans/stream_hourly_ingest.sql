-- Per producer and hour: distinct messages and their summed size (DuckDB)
WITH firsts AS (SELECT DISTINCT ON (delta_id) * FROM count_deltas)
SELECT producer, time_bucket(INTERVAL 1 HOUR, event_time::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time::TIMESTAMP) + INTERVAL 1 HOUR AS window_end,
       count(*) AS deltas, sum(delta)::BIGINT AS total
FROM firsts GROUP BY 1, 2, 3
