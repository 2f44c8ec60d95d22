-- First latency cliff per service on the curve of run means built from the calls.
{calls}
, r AS (SELECT run_key, any_value(service_id) AS service_id, any_value(batch_size) AS batch_size,
               avg(latency_s) AS avg_latency FROM calls GROUP BY run_key)
, c AS (SELECT service_id, batch_size, 1000.0 * avg(avg_latency) AS lat FROM r GROUP BY 1, 2)
, s AS (SELECT *, (lat - lag(lat) OVER w) / (batch_size - lag(batch_size) OVER w) AS slope
        FROM c WINDOW w AS (PARTITION BY service_id ORDER BY batch_size))
, t AS (SELECT *, avg(slope) OVER (PARTITION BY service_id)
                  + 1.5 * stddev_samp(slope) OVER (PARTITION BY service_id) AS thr FROM s)
, f AS (SELECT service_id, count(*) AS points, min(CASE WHEN slope > thr THEN batch_size END) AS first_cliff
        FROM t GROUP BY 1)
SELECT f.service_id, f.points, f.first_cliff,
       (SELECT count(*) FROM c WHERE c.service_id = f.service_id AND c.batch_size >= f.first_cliff) AS saturated_points
FROM f
