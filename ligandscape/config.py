"""Campaign conventions and default parameters.

Every job takes these as keyword arguments; the values here are only the
defaults of a campaign laid out as ``<root>/<target>/<hit>/`` with result
trees ``MMPBSACal/``, ``HBonds/`` and ``FEL/`` beside the targets.
"""

from __future__ import annotations

# Root of the campaign tree as it appears in the directory listing.
CAMPAIGN_ROOT = "/data/MD Campaign"

# Targets the analyses are configured for, and the case-sensitive prefix of hit directories.
TARGETS = ("KX7", "RZ2", "MTB4")
HIT_PREFIX = "Hit"
# Directories of simulations without a ligand start so.
FREE_PREFIX = "Apo"

# Targets whose topologies get explicit default dihedral parameters before the energy solver runs.
PATCH_TARGETS = ("RZ2",)
# Replacement for a lone trailing dihedral function 4: function, phase, force constant, multiplicity.
DIHEDRAL_DEFAULTS = "    4   180.00   4.60240   2"

# Index group numbers used by the analyses (groups count from 0 in file order).
GROUP_SYSTEM = 0
GROUP_PROTEIN = 1
GROUP_CALPHA = 3
GROUP_BACKBONE = 4
GROUP_LIGAND = 13
GROUP_COMPLEX = 20

# Residue name of the ligand, occupancy threshold and report sizes.
LIGAND_RESNAME = "MOL"
OCCUPANCY_THRESHOLD = 0.15
OCCUPANCY_TOP_K = 10
ENERGY_TOP_K = 6

# The 20 standard amino-acid residue names.
AMINO_ACIDS = (
    "ALA", "ARG", "ASN", "ASP", "CYS", "GLN", "GLU", "GLY", "HIS", "ILE",
    "LEU", "LYS", "MET", "PHE", "PRO", "SER", "THR", "TRP", "TYR", "VAL",
)
# Residue names of single-atom ions.
ION_RESNAMES = ("NA", "CL")

# Interaction types of a ligand-protein fingerprint, named from the ligand's side.
INTERACTION_TYPES = (
    "VdWContact", "Hydrophobic", "HBDonor", "HBAcceptor",
    "Cationic", "Anionic", "PiStacking", "CationPi",
)

# Energy terms of the end-state solver and the species of a binding calculation.
ENERGY_TERMS = ("VDWAALS", "EEL", "EGB", "ESURF")
SPECIES = ("complex", "receptor", "ligand")

# Analyses, their finished-run markers (relative to the campaign root, per system) and required inputs.
ANALYSES = {
    "mmpbsa": {
        "tree": "MMPBSACal",
        "marker": "FINAL_RESULTS_MMPBSA.dat",
        "required": ("md.tpr", "md_fit.xtc", "index.ndx", "topol.top"),
    },
    "hbonds": {
        "tree": "HBonds",
        "marker": "total_hbonds.xvg",
        "required": ("md.tpr", "md_fit.xtc", "index.ndx"),
    },
    "fel": {
        "tree": "FEL",
        "marker": "pc12_gibbs.png",
        "required": ("md.tpr", "md.xtc", "index.ndx"),
    },
}
# Inputs of the occupancy analysis: topology, centred trajectory and a first-frame structure.
OCCUPANCY_REQUIRED = ("md.tpr", "md_center.xtc", "frame*.pdb")

# Geometry defaults (nm, degrees, K).
HBOND_DISTANCE = 0.35
HBOND_ANGLE = 30.0
CONTACT_CUTOFF = 0.35
POCKET_CUTOFF = 0.5
RESIDUE_DISTANCE_CUTOFF = 0.6
POSE_CUTOFF = 0.2
TEMPERATURE = 300.0
GAS_CONSTANT = 0.008314462618  # kJ/(mol K)
GAS_CONSTANT_KCAL = 0.001987204  # kcal/(mol K), the unit of the solver's energies
LANDSCAPE_BINS = 32
LANDSCAPE_LEVELS = 100
