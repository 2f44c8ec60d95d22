{runs}
{cost}
, sc AS (
  SELECT service_id, batch_size, total,
         coalesce((max(lat) OVER w - lat) / nullif(max(lat) OVER w - min(lat) OVER w, 0), 1) AS a,
         coalesce((max(total) OVER w - total) / nullif(max(total) OVER w - min(total) OVER w, 0), 1) AS b,
         coalesce((max(rate) OVER w - rate) / nullif(max(rate) OVER w - min(rate) OVER w, 0), 1) AS c
  FROM cost WINDOW w AS (PARTITION BY service_id)
), win AS (
  SELECT service_id, batch_size, total, ord
  FROM sc, (VALUES (0, 0.6, 0.2, 0.2), (1, 0.2, 0.6, 0.2), (2, 0.2, 0.2, 0.6)) v(ord, x, y, z)
  QUALIFY row_number() OVER (PARTITION BY service_id, ord ORDER BY x * a + y * b + z * c DESC, batch_size) = 1
), pick AS (
  SELECT service_id, batch_size, any_value(total) AS total FROM win GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY count(*) DESC, min(ord)) = 1
), ev AS (
  SELECT DISTINCT ON (event_id) * FROM telemetry_stream
), d AS (
  SELECT service_id, CAST(event_time AS DATE) AS day, count(*) AS events, CAST(sum(batch_size) AS BIGINT) AS requests,
         count(*) FILTER (WHERE latency_ms > 20) AS breaches,
         sum(latency_ms / 1000 * cpu_cost_per_hour / 3600 + CASE WHEN latency_ms > 20 THEN breach_penalty_usd ELSE 0 END) AS actual_usd
  FROM ev LEFT JOIN services USING (service_id)
  WHERE latency_ms IS NOT NULL AND NOT (lower(CAST(latency_ms AS VARCHAR)) IN ('nan', '-nan'))
  GROUP BY 1, 2
)
SELECT d.*, batch_size AS recommended_batch, requests * total AS recommended_usd, actual_usd - requests * total AS savings_usd
FROM d LEFT JOIN pick USING (service_id)
