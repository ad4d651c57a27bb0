-- Running mean of each system's per-frame total binding energy in frame order.
SELECT target, hit, frame, total,
       count(*) OVER w AS n,
       avg(total) OVER w AS running_mean
FROM ({frame_total_energy})
WINDOW w AS (PARTITION BY target, hit ORDER BY frame ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
