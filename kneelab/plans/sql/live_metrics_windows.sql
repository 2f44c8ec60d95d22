WITH ev AS (
  SELECT DISTINCT ON (event_id) *, make_timestamp(CAST(floor(epoch_us(event_time) / 15000000) AS BIGINT) * 15000000)
         AS window_start
  FROM telemetry_stream
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY service_id, window_start ORDER BY event_time DESC, event_id DESC) AS k
  FROM ev
),
w AS (
  SELECT service_id, window_start, window_start + INTERVAL 15 SECOND AS window_end, count(*) AS requests,
         count(*) FILTER (WHERE latency_ms > 20) AS breaches,
         max(latency_ms) FILTER (WHERE k = 1) AS latency_ms, max(cpu_pct) FILTER (WHERE k = 1) AS cpu_pct,
         max(memory_pct) FILTER (WHERE k = 1) AS memory_pct, max(throughput) FILTER (WHERE k = 1) AS throughput,
         max(cv_latency) FILTER (WHERE k = 1) AS cv_latency, max(batch_size) FILTER (WHERE k = 1) AS batch_size
  FROM r GROUP BY service_id, window_start
)
SELECT *, sum(requests) OVER (PARTITION BY service_id ORDER BY window_start) AS total_requests,
       sum(breaches) OVER (PARTITION BY service_id ORDER BY window_start) AS total_breaches
FROM w
