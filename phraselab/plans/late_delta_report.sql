-- Messages more than an hour behind the event-time front of earlier messages (DuckDB)
WITH ordered AS (SELECT *, row_number() OVER () AS pos FROM count_deltas),
fronted AS (
  SELECT *, max(event_time) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front,
         min(pos) OVER (PARTITION BY delta_id) AS first_pos
  FROM ordered)
SELECT delta_id, producer, event_time::TIMESTAMP AS event_time, front::TIMESTAMP AS front,
       (epoch_us(front) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM fronted WHERE pos = first_pos AND event_time < front - INTERVAL 1 HOUR
