-- Hits of each configured target ranked by mean total binding energy (lowest first, ties by hit).
WITH t AS (SELECT * FROM ({frame_total_energy}) WHERE target IN ('KX7', 'RZ2', 'MTB4') AND starts_with(hit, 'Hit')),
s AS (SELECT target, hit, count(*) AS frames, avg(total) AS mean, stddev_pop(total) / sqrt(count(*)) AS sem FROM t GROUP BY target, hit)
SELECT target, hit, frames, mean, sem, CAST(row_number() OVER (PARTITION BY target ORDER BY mean, hit) AS INTEGER) AS rank FROM s
