-- Per system: first frame starting 20 consecutive existing frames without any contact.
WITH f AS (SELECT target, hit, frame, min(time_ps) AS time_ps FROM frames GROUP BY target, hit, frame),
free AS (SELECT f.* FROM f WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE c.target = f.target AND c.hit = f.hit AND c.frame = f.frame)),
g AS (SELECT *, frame - row_number() OVER (PARTITION BY target, hit ORDER BY frame) AS grp FROM free),
r AS (SELECT target, hit, min(frame) AS start FROM g GROUP BY target, hit, grp HAVING count(*) >= 20),
u AS (SELECT target, hit, min(start) AS unbind_frame FROM r GROUP BY target, hit),
s AS (SELECT DISTINCT target, hit FROM f)
SELECT s.target, s.hit, u.unbind_frame IS NOT NULL AS unbound, u.unbind_frame, f.time_ps AS unbind_time_ps
FROM s LEFT JOIN u ON u.target = s.target AND u.hit = s.hit
LEFT JOIN f ON f.target = s.target AND f.hit = s.hit AND f.frame = u.unbind_frame
