{runs}
{verdicts}
{requests}
SELECT near.request_id, near.service_id, near.batch_size, near.matched_batch, vv.quick_type AS bottleneck_type,
       vv.quick_severity AS severity
FROM near JOIN vv ON vv.service_id = near.service_id AND vv.batch_size = near.matched_batch
