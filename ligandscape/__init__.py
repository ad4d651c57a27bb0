"""Spark analytics for protein-ligand molecular-dynamics campaigns.

Trajectories, topologies, energies and result files of many simulated systems
are held as tables keyed by ``(target, hit)``; every analysis is a DataFrame job
over the whole campaign at once.
"""
