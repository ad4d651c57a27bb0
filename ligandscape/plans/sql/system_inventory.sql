-- One overview row per system of the topology table.
WITH a AS (SELECT DISTINCT ON (target, hit, atom_id) * FROM atoms),
aa(r) AS (VALUES ('ALA'), ('ARG'), ('ASN'), ('ASP'), ('CYS'), ('GLN'), ('GLU'), ('GLY'), ('HIS'), ('ILE'),
                 ('LEU'), ('LYS'), ('MET'), ('PHE'), ('PRO'), ('SER'), ('THR'), ('TRP'), ('TYR'), ('VAL')),
sz AS (
  SELECT target, hit, count(*) AS atoms,
         count(DISTINCT res_index) FILTER (WHERE resname IN (SELECT r FROM aa)) AS residues,
         min(resname) FILTER (WHERE resname NOT IN (SELECT r FROM aa) AND resname NOT IN ('NA', 'CL')) AS ligand
  FROM a GROUP BY target, hit
),
fr AS (SELECT target, hit, count(DISTINCT frame) AS frames, (max(time_ps) - min(time_ps)) / 1000.0 AS simulated_ns FROM frames GROUP BY target, hit),
co AS (SELECT target, hit, count(*) AS coord_rows FROM coords GROUP BY target, hit),
fi AS (
  SELECT target, hit,
         bool_or(name = 'FINAL_DECOMP_MMPBSA.dat') AS has_decomp,
         bool_or(name = 'total_hbonds.xvg') AS has_hbonds,
         bool_or(name = 'pc12_gibbs.png') AS has_landscape
  FROM system_files GROUP BY target, hit
)
SELECT sz.target, sz.hit, atoms, residues, ligand, coalesce(frames, 0) AS frames, simulated_ns,
       coalesce(coord_rows, 0) AS coord_rows, coalesce(has_decomp, false) AS has_decomp,
       coalesce(has_hbonds, false) AS has_hbonds, coalesce(has_landscape, false) AS has_landscape
FROM sz
LEFT JOIN fr ON fr.target = sz.target AND fr.hit = sz.hit
LEFT JOIN co ON co.target = sz.target AND co.hit = sz.hit
LEFT JOIN fi ON fi.target = sz.target AND fi.hit = sz.hit
