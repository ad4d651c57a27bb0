-- Systems <root>/<target>/<hit>/ of the configured targets with a 'Hit' prefix, and their distinct files.
WITH p AS (
  SELECT regexp_extract(path, '^/data/MD Campaign/([^/]+)/([^/]+)/([^/]+)$', 1) AS target,
         regexp_extract(path, '^/data/MD Campaign/([^/]+)/([^/]+)/([^/]+)$', 2) AS hit,
         path
  FROM system_files
)
SELECT target, hit, count(DISTINCT path) AS files
FROM p
WHERE target IN ('KX7', 'RZ2', 'MTB4') AND starts_with(hit, 'Hit')
GROUP BY target, hit
