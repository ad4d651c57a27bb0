-- Per analysis and configured target: systems found, done (marker listed), pending, pending without all inputs.
WITH p AS (
  SELECT regexp_extract(path, '^/data/MD Campaign/([^/]+)/([^/]+)/([^/]+)$', 1) AS target,
         regexp_extract(path, '^/data/MD Campaign/([^/]+)/([^/]+)/([^/]+)$', 2) AS hit,
         regexp_extract(path, '^/data/MD Campaign/([^/]+)/([^/]+)/([^/]+)$', 3) AS name
  FROM system_files
),
sys AS (
  SELECT target, hit,
         bool_or(name = 'md.tpr') AS tpr, bool_or(name = 'md_fit.xtc') AS fit, bool_or(name = 'md.xtc') AS xtc,
         bool_or(name = 'index.ndx') AS ndx, bool_or(name = 'topol.top') AS top
  FROM p WHERE target IN ('KX7', 'RZ2', 'MTB4') AND starts_with(hit, 'Hit')
  GROUP BY target, hit
),
a(analysis, tree, marker) AS (VALUES ('mmpbsa', 'MMPBSACal', 'FINAL_RESULTS_MMPBSA.dat'), ('hbonds', 'HBonds', 'total_hbonds.xvg'), ('fel', 'FEL', 'pc12_gibbs.png')),
m AS (
  SELECT DISTINCT a.analysis,
         regexp_extract(f.path, '^/data/MD Campaign/[^/]+/([^/]+)/([^/]+)/[^/]+$', 1) AS target,
         regexp_extract(f.path, '^/data/MD Campaign/[^/]+/([^/]+)/([^/]+)/[^/]+$', 2) AS hit
  FROM system_files f JOIN a ON f.path LIKE '/data/MD Campaign/' || a.tree || '/%/%/' || a.marker
  WHERE regexp_matches(f.path, '^/data/MD Campaign/[^/]+/[^/]+/[^/]+/[^/]+$')
),
s AS (
  SELECT a.analysis, sys.target,
         m.hit IS NOT NULL AS done,
         CASE a.analysis WHEN 'mmpbsa' THEN tpr AND fit AND ndx AND top
                         WHEN 'hbonds' THEN tpr AND fit AND ndx
                         ELSE tpr AND xtc AND ndx END AS ready
  FROM sys CROSS JOIN a
  LEFT JOIN m ON m.analysis = a.analysis AND m.target = sys.target AND m.hit = sys.hit
),
g AS (SELECT a.analysis, t.target FROM a CROSS JOIN (VALUES ('KX7'), ('RZ2'), ('MTB4')) t(target))
SELECT g.analysis, g.target,
       count(s.target) AS found,
       count(s.target) FILTER (WHERE s.done) AS done,
       count(s.target) FILTER (WHERE NOT s.done) AS pending,
       count(s.target) FILTER (WHERE NOT s.done AND NOT s.ready) AS failed
FROM g LEFT JOIN s ON s.analysis = g.analysis AND s.target = g.target
GROUP BY g.analysis, g.target
