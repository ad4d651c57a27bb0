-- Per system: bound frames (any contact), their fraction, longest bound stretch and first bound frame.
WITH f AS (SELECT DISTINCT target, hit, frame FROM frames),
b AS (SELECT f.* FROM f WHERE EXISTS (SELECT 1 FROM contacts c WHERE c.target = f.target AND c.hit = f.hit AND c.frame = f.frame)),
g AS (SELECT *, frame - row_number() OVER (PARTITION BY target, hit ORDER BY frame) AS grp FROM b),
r AS (SELECT target, hit, count(*) AS len FROM g GROUP BY target, hit, grp),
n AS (SELECT target, hit, count(*) AS frames FROM f GROUP BY target, hit)
SELECT n.target, n.hit, n.frames,
       coalesce((SELECT count(*) FROM b WHERE b.target = n.target AND b.hit = n.hit), 0) AS bound_frames,
       coalesce((SELECT count(*) FROM b WHERE b.target = n.target AND b.hit = n.hit), 0) / n.frames AS bound_fraction,
       CAST(coalesce((SELECT max(len) FROM r WHERE r.target = n.target AND r.hit = n.hit), 0) AS INTEGER) AS longest_run,
       (SELECT min(frame) FROM b WHERE b.target = n.target AND b.hit = n.hit) AS first_bound
FROM n
