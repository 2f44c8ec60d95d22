WITH ev AS (SELECT DISTINCT ON (event_id) service_id, date_trunc('hour', event_time) AS hour, latency_ms
            FROM telemetry_stream),
b AS (SELECT unnest([5.0, 8.0, 10.0, 12.0, 15.0, 18.0, 20.0, 25.0, 30.0, 50.0, 'inf'::DOUBLE]) AS le)
SELECT service_id, hour, le, count(*) FILTER (WHERE latency_ms <= le) AS cumulative_count, sum(latency_ms) AS sum_ms,
       count(*) AS count
FROM ev CROSS JOIN b GROUP BY service_id, hour, le
