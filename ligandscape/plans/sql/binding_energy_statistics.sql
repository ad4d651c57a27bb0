-- Binding energy per term and in total, for configured systems without a FINAL_RESULTS_MMPBSA.dat marker.
WITH done AS (
  SELECT DISTINCT regexp_extract(path, '^/data/MD Campaign/MMPBSACal/([^/]+)/([^/]+)/FINAL_RESULTS_MMPBSA\.dat$', 1) AS target,
                  regexp_extract(path, '^/data/MD Campaign/MMPBSACal/([^/]+)/([^/]+)/FINAL_RESULTS_MMPBSA\.dat$', 2) AS hit
  FROM system_files
  WHERE regexp_matches(path, '^/data/MD Campaign/MMPBSACal/[^/]+/[^/]+/FINAL_RESULTS_MMPBSA\.dat$')
),
e AS (
  SELECT * FROM energies x
  WHERE residue IS NULL AND term IN ('VDWAALS', 'EEL', 'EGB', 'ESURF')
    AND target IN ('KX7', 'RZ2', 'MTB4') AND starts_with(hit, 'Hit')
    AND NOT EXISTS (SELECT 1 FROM done WHERE done.target = x.target AND done.hit = x.hit)
),
cell AS (
  SELECT target, hit, frame, term,
         max(energy) FILTER (WHERE species = 'complex') AS c,
         max(energy) FILTER (WHERE species = 'receptor') AS r,
         max(energy) FILTER (WHERE species = 'ligand') AS l
  FROM e GROUP BY target, hit, frame, term
),
d AS (SELECT target, hit, frame, term, c - r - l AS delta FROM cell WHERE c IS NOT NULL AND r IS NOT NULL AND l IS NOT NULL),
tot AS (SELECT target, hit, frame, 'TOTAL' AS term, sum(delta) AS delta FROM d GROUP BY target, hit, frame HAVING count(*) = 4),
x AS (SELECT * FROM d UNION ALL SELECT * FROM tot)
SELECT target, hit, term, count(*) AS frames, avg(delta) AS mean, stddev_pop(delta) AS sd,
       stddev_pop(delta) / sqrt(count(*)) AS sem
FROM x GROUP BY target, hit, term
