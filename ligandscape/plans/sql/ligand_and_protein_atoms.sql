-- Ligand atoms (residue MOL) and protein atoms (standard amino acids).
SELECT DISTINCT target, hit, atom_id,
       CASE WHEN resname = 'MOL' THEN 'ligand' ELSE 'protein' END AS side, resname, resid, chain
FROM atoms
WHERE resname = 'MOL' OR resname IN ('ALA', 'ARG', 'ASN', 'ASP', 'CYS', 'GLN', 'GLU', 'GLY', 'HIS', 'ILE',
                                      'LEU', 'LYS', 'MET', 'PHE', 'PRO', 'SER', 'THR', 'TRP', 'TYR', 'VAL')
