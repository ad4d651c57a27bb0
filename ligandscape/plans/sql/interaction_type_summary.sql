-- Per system and interaction type: frames with any such contact, their fraction, residues showing it.
WITH f AS (SELECT target, hit, count(DISTINCT frame) AS frames FROM frames GROUP BY target, hit),
t(interaction) AS (VALUES ('VdWContact'), ('Hydrophobic'), ('HBDonor'), ('HBAcceptor'), ('Cationic'), ('Anionic'), ('PiStacking'), ('CationPi')),
p AS (
  SELECT target, hit, interaction, count(DISTINCT frame) AS fw, count(DISTINCT residue) AS r
  FROM contacts GROUP BY target, hit, interaction
)
SELECT f.target, f.hit, t.interaction, coalesce(p.fw, 0) AS frames_with,
       coalesce(p.fw, 0) / f.frames AS occupancy, coalesce(p.r, 0) AS residues
FROM f CROSS JOIN t
LEFT JOIN p ON p.target = f.target AND p.hit = f.hit AND p.interaction = t.interaction
