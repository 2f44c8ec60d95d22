{runs}
{corr}
SELECT service_id, metric_a, metric_b, n, r FROM cm
