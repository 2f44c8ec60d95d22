{live}
SELECT event_id, service_id, event_time, p AS breach_probability, alert, actual, outcome, level FROM scored
