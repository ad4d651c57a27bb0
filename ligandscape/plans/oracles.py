"""Reference SQL of the jobs whose result plain SQL states, for checking the Spark plans.

Each ``.sql`` file in ``sql/`` is named for what it computes and runs in
DuckDB over the campaign tables registered as views under their own names.
A file may include another as a subquery with ``{name}``.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")

# Job name -> SQL file (without extension) that states its result.
ORACLES = {
    "discover_systems": "discovered_systems",
    "pending_systems": "pending_energy_systems",
    "campaign_run_report": "campaign_run_counts",
    "binding_report": "binding_energy_statistics",
    "residue_decomposition": "residue_energy_statistics",
    "hit_ranking_by_target": "hit_energy_ranking",
    "binding_energy_convergence": "running_mean_energy",
    "block_averaged_error": "block_standard_error",
    "energy_cells_audit": "energy_cell_counts",
    "campaign_inventory": "system_inventory",
}


def sql_text(name: str) -> str:
    """The SQL of one file, with ``{other}`` includes expanded."""
    text = (_SQL / f"{name}.sql").read_text()
    for other in sorted(p.stem for p in _SQL.glob("*.sql")):
        token = "{" + other + "}"
        if token in text:
            inner = "\n".join(
                line for line in sql_text(other).splitlines() if not line.lstrip().startswith("--")
            )
            text = text.replace(token, inner)
    return text


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL of its expected result."""
    return {job: sql_text(name) for job, name in ORACLES.items()}
