{runs}
{spikes}
, g AS (
  SELECT service_id, batch_size, count(*) AS runs, sum(CAST(spike AS INTEGER)) / count(*) AS spike_share,
         avg(avg_ms) FILTER (WHERE spike) AS spike_ms, avg(avg_ms) FILTER (WHERE NOT spike) AS clean_ms
  FROM sp GROUP BY service_id, batch_size
)
SELECT service_id, batch_size, runs, spike_share, spike_ms, clean_ms, spike_ms - clean_ms AS delta_ms,
       coalesce(spike_share * greatest(spike_ms - clean_ms, 0.0), 0.0) AS severity,
       coalesce(round_even(spike_ms - clean_ms, 2) > 2, false) AS significant
FROM g
