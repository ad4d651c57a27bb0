-- Per system: expected, present, missing, all-null and repeated energy cells.
WITH c AS (
  SELECT target, hit, frame, species, residue, term, count(*) AS n, count(energy) AS v
  FROM energies GROUP BY target, hit, frame, species, residue, term
),
s AS (
  SELECT target, hit, count(DISTINCT frame) AS frames, count(DISTINCT residue) AS labels, count(*) AS present,
         count(*) FILTER (WHERE v = 0) AS null_cells, sum(n) AS rows
  FROM c GROUP BY target, hit
)
SELECT target, hit, frames, labels, frames * (12 + 8 * labels) AS expected, present,
       frames * (12 + 8 * labels) - present AS missing, null_cells, CAST(rows - present AS BIGINT) AS repeated_rows
FROM s
