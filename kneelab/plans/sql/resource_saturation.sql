{runs}
{stress}
SELECT service_id, batch_size, throughput_stress, latency_stress, variance_stress, cpu_stress, memory_stress, dominant,
       score, CASE WHEN score > 66 THEN 'High' WHEN score > 33 THEN 'Medium' ELSE 'Low' END AS level
FROM dom
