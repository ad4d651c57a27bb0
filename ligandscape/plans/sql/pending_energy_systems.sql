-- Discovered systems without a FINAL_RESULTS_MMPBSA.dat marker in the MMPBSACal tree.
WITH p AS (
  SELECT regexp_extract(path, '^/data/MD Campaign/([^/]+)/([^/]+)/([^/]+)$', 1) AS target,
         regexp_extract(path, '^/data/MD Campaign/([^/]+)/([^/]+)/([^/]+)$', 2) AS hit
  FROM system_files
),
found AS (SELECT DISTINCT target, hit FROM p WHERE target IN ('KX7', 'RZ2', 'MTB4') AND starts_with(hit, 'Hit')),
done AS (
  SELECT DISTINCT regexp_extract(path, '^/data/MD Campaign/MMPBSACal/([^/]+)/([^/]+)/FINAL_RESULTS_MMPBSA\.dat$', 1) AS target,
                  regexp_extract(path, '^/data/MD Campaign/MMPBSACal/([^/]+)/([^/]+)/FINAL_RESULTS_MMPBSA\.dat$', 2) AS hit
  FROM system_files
  WHERE regexp_matches(path, '^/data/MD Campaign/MMPBSACal/[^/]+/[^/]+/FINAL_RESULTS_MMPBSA\.dat$')
)
SELECT target, hit FROM found
WHERE NOT EXISTS (SELECT 1 FROM done WHERE done.target = found.target AND done.hit = found.hit)
