-- Shared prefix: resource stress per point over the curve with forward-filled CPU.
, f AS (
  SELECT *, last_value(cpu IGNORE NULLS) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpu_filled
  FROM runs
), c AS (
  SELECT service_id, batch_size, avg(avg_ms) AS lat, avg(tp) AS tp, avg(cv) AS cv, avg(cpu_filled) AS cpu,
         avg(mem) AS mem
  FROM f GROUP BY service_id, batch_size
), i AS (SELECT *, max(tp) OVER (PARTITION BY service_id) - tp AS inv FROM c),
st AS (
  SELECT *,
    CASE WHEN inv IS NULL THEN NULL WHEN max(inv) OVER w = min(inv) OVER w THEN 50.0
         ELSE (inv - min(inv) OVER w) / (max(inv) OVER w - min(inv) OVER w) * 100.0 END AS throughput_stress,
    CASE WHEN lat IS NULL THEN NULL WHEN max(lat) OVER w = min(lat) OVER w THEN 50.0
         ELSE (lat - min(lat) OVER w) / (max(lat) OVER w - min(lat) OVER w) * 100.0 END AS latency_stress,
    CASE WHEN cv IS NULL THEN NULL WHEN max(cv) OVER w = min(cv) OVER w THEN 50.0
         ELSE (cv - min(cv) OVER w) / (max(cv) OVER w - min(cv) OVER w) * 100.0 END AS variance_stress,
    CASE WHEN cpu IS NULL THEN NULL WHEN max(cpu) OVER w = min(cpu) OVER w THEN 50.0
         ELSE (cpu - min(cpu) OVER w) / (max(cpu) OVER w - min(cpu) OVER w) * 100.0 END AS cpu_stress,
    CASE WHEN mem IS NULL THEN NULL WHEN max(mem) OVER w = min(mem) OVER w THEN 50.0
         ELSE (mem - min(mem) OVER w) / (max(mem) OVER w - min(mem) OVER w) * 100.0 END AS memory_stress
  FROM i WINDOW w AS (PARTITION BY service_id)
), dom AS (
  SELECT *, list_max([{'s': coalesce(throughput_stress, -1.0), 'p': 0, 'n': 'throughput'},
                      {'s': coalesce(latency_stress, -1.0), 'p': -1, 'n': 'latency'},
                      {'s': coalesce(variance_stress, -1.0), 'p': -2, 'n': 'variance'},
                      {'s': coalesce(cpu_stress, -1.0), 'p': -3, 'n': 'cpu'},
                      {'s': coalesce(memory_stress, -1.0), 'p': -4, 'n': 'memory'}]).n AS dominant,
         round((throughput_stress + latency_stress + variance_stress + cpu_stress + memory_stress) / 5.0, 1) AS score
  FROM st
)
