{runs}
{verdicts}
SELECT service_id, batch_size, alarm, fired, n_alarms FROM (
  SELECT service_id, batch_size, n_alarms,
         unnest([{'alarm': 'throughput_collapsing', 'fired': a_t}, {'alarm': 'latency_growing_fast', 'fired': a_l},
                 {'alarm': 'cpu_elevated', 'fired': a_c}, {'alarm': 'high_variance', 'fired': a_v},
                 {'alarm': 'sla_frequently_breached', 'fired': a_s},
                 {'alarm': 'nonlinear_acceleration', 'fired': a_n}], recursive := true)
  FROM vs)
