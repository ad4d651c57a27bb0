-- Fraction of each system's frames holding each (ligand, residue, interaction) of the fingerprint.
WITH f AS (SELECT target, hit, count(DISTINCT frame) AS frames FROM frames GROUP BY target, hit),
h AS (
  SELECT target, hit, ligand, residue, interaction, count(DISTINCT frame) AS frames_with
  FROM contacts GROUP BY target, hit, ligand, residue, interaction
)
SELECT h.target, h.hit, ligand, residue, interaction, frames_with, frames, frames_with / frames AS occupancy
FROM h JOIN f ON h.target = f.target AND h.hit = f.hit
