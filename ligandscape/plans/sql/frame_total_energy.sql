-- Per-frame TOTAL binding energy of every system (frames with all four term deltas).
WITH cell AS (
  SELECT target, hit, frame, term,
         max(energy) FILTER (WHERE species = 'complex') AS c,
         max(energy) FILTER (WHERE species = 'receptor') AS r,
         max(energy) FILTER (WHERE species = 'ligand') AS l
  FROM energies WHERE residue IS NULL AND term IN ('VDWAALS', 'EEL', 'EGB', 'ESURF')
  GROUP BY target, hit, frame, term
)
SELECT target, hit, frame, sum(c - r - l) AS total
FROM cell WHERE c IS NOT NULL AND r IS NOT NULL AND l IS NOT NULL
GROUP BY target, hit, frame HAVING count(*) = 4
