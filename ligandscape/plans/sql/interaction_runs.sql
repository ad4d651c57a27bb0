-- Uninterrupted runs of consecutive frames per ligand-residue interaction.
WITH d AS (SELECT DISTINCT target, hit, ligand, residue, interaction, frame FROM contacts),
g AS (SELECT *, frame - row_number() OVER (PARTITION BY target, hit, ligand, residue, interaction ORDER BY frame) AS grp FROM d),
r AS (SELECT target, hit, ligand, residue, interaction, count(*) AS len FROM g GROUP BY target, hit, ligand, residue, interaction, grp)
SELECT target, hit, ligand, residue, interaction, count(*) AS runs, sum(len) AS frames_with,
       sum(len) / count(*) AS mean_length, CAST(max(len) AS INTEGER) AS longest
FROM r GROUP BY target, hit, ligand, residue, interaction
