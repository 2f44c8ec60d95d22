{log},
t AS (SELECT unnest([0.3, 0.5, 0.7]) AS threshold),
c AS (
  SELECT session_id, threshold,
         count(*) FILTER (WHERE breach_probability >= threshold AND actual) AS tp,
         count(*) FILTER (WHERE breach_probability >= threshold AND NOT coalesce(actual, false)) AS fp,
         count(*) FILTER (WHERE breach_probability < threshold AND actual) AS fn,
         count(*) FILTER (WHERE breach_probability < threshold AND NOT coalesce(actual, false)) AS tn
  FROM out CROSS JOIN t WHERE breach_probability IS NOT NULL GROUP BY session_id, threshold
),
r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
         CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0.0 END AS fpr,
         CASE WHEN tp + fp > 0 THEN fp / (tp + fp) ELSE 0.0 END AS fatigue
  FROM c
),
f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
         row_number() OVER (PARTITION BY session_id ORDER BY recall DESC, threshold) AS pick
  FROM r
)
SELECT session_id, threshold, tp, fp, fn, tn, precision, recall, f1, fpr, fatigue, pick = 1 AS best FROM f
