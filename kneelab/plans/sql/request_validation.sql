-- Distinct requests with the names of every violated field, in rule order.
WITH r AS (SELECT DISTINCT * FROM score_requests),
v AS (
  SELECT request_id, service_id,
         list_filter([
           CASE WHEN batch_size IS NULL OR batch_size < 1 OR batch_size > 1024 THEN 'batch_size' END,
           CASE WHEN cpu_usage IS NULL OR (lower(CAST(cpu_usage AS VARCHAR)) IN ('nan', '-nan')) OR cpu_usage < 0 OR cpu_usage > 100 THEN 'cpu_usage' END,
           CASE WHEN throughput IS NULL OR (lower(CAST(throughput AS VARCHAR)) IN ('nan', '-nan')) OR throughput < 0 THEN 'throughput' END,
           CASE WHEN cv_latency IS NULL OR (lower(CAST(cv_latency AS VARCHAR)) IN ('nan', '-nan')) OR cv_latency < 0 THEN 'cv_latency' END
         ], lambda x: x IS NOT NULL) AS violations
  FROM r
)
SELECT request_id, service_id, len(violations) = 0 AS accepted, violations FROM v
