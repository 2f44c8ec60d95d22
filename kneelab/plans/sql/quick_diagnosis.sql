{runs}
{verdicts}
SELECT service_id, batch_size, quick_type AS bottleneck_type, quick_severity AS severity, NULL AS advice FROM vv
