SELECT DISTINCT ON (event_id) event_id, service_id, host, event_time, arrival_time, batch_size, latency_ms, cpu_pct,
       memory_pct, throughput, cv_latency
FROM telemetry_stream
