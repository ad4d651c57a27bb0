-- Per system and residue: statistics of the per-frame total of complex minus own species over the four terms.
WITH cell AS (
  SELECT target, hit, frame, residue, term,
         max(energy) FILTER (WHERE species = 'complex') AS c,
         max(energy) FILTER (WHERE species = CASE WHEN starts_with(residue, 'R:') THEN 'receptor'
                                                   WHEN starts_with(residue, 'L:') THEN 'ligand' END) AS o
  FROM energies
  WHERE residue IS NOT NULL AND term IN ('VDWAALS', 'EEL', 'EGB', 'ESURF')
  GROUP BY target, hit, frame, residue, term
),
f AS (
  SELECT target, hit, frame, residue, sum(c - o) AS total
  FROM cell WHERE c IS NOT NULL AND o IS NOT NULL
  GROUP BY target, hit, frame, residue HAVING count(*) = 4
)
SELECT target, hit, residue, count(*) AS frames, avg(total) AS mean, stddev_pop(total) AS sd,
       stddev_pop(total) / sqrt(count(*)) AS sem
FROM f GROUP BY target, hit, residue
