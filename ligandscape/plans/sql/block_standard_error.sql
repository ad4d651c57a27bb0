-- Standard error of the mean total energy from full blocks of 10 consecutive frames.
WITH t AS (SELECT *, (row_number() OVER (PARTITION BY target, hit ORDER BY frame) - 1) // 10 AS b FROM ({frame_total_energy})),
m AS (SELECT target, hit, b, avg(total) AS bm FROM t GROUP BY target, hit, b HAVING count(*) = 10)
SELECT target, hit, count(*) AS blocks, avg(bm) AS mean, stddev_samp(bm) / sqrt(count(*)) AS sem
FROM m GROUP BY target, hit HAVING count(*) >= 2
