{log},
v AS (SELECT session_id, coalesce(actual, false) AS actual, breach_probability AS p FROM out
      WHERE breach_probability IS NOT NULL),
g AS (
  SELECT session_id, actual, min(p) AS lo, max(p) AS hi, count(*) AS n, CASE WHEN actual THEN 10 ELSE 20 END AS nb
  FROM v GROUP BY session_id, actual
),
b AS (
  SELECT v.session_id, v.actual,
         CASE WHEN g.hi = g.lo THEN 1 ELSE least(CAST(floor((v.p - g.lo) / ((g.hi - g.lo) / g.nb)) AS INTEGER) + 1, g.nb)
         END AS bin
  FROM v JOIN g USING (session_id, actual)
),
cnt AS (SELECT session_id, actual, bin, count(*) AS c FROM b GROUP BY ALL),
grid AS (SELECT session_id, actual, lo, hi, n, nb, unnest(range(1, nb + 1)) AS bin FROM g)
SELECT grid.session_id, grid.actual, CAST(grid.bin AS INTEGER) AS bin,
       lo + (grid.bin - 1) * ((hi - lo) / nb) AS bin_low, lo + grid.bin * ((hi - lo) / nb) AS bin_high,
       coalesce(cnt.c, 0) AS count,
       CASE WHEN hi > lo THEN coalesce(cnt.c, 0) / (n * ((hi - lo) / nb)) END AS density
FROM grid LEFT JOIN cnt ON grid.session_id = cnt.session_id AND grid.actual = cnt.actual AND grid.bin = cnt.bin
