"""Run one job over a campaign folder and write its result.

    python -m ligandscape JOB TABLES_FOLDER OUTPUT_FOLDER

Report jobs write their per-system CSV reports; every other job writes its
result as Parquet partitioned by system. On a cluster, submit this module
with ``spark-submit`` and set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
from inspect import isfunction, signature

from pyspark.sql import functions as F

from ligandscape.plans import campaign, decisions, energy, files, occupancy, sinks, structure
from ligandscape.session import build_session
from ligandscape.sources.tables import Campaign
from ligandscape.streaming import jobs as streams

MODULES = (campaign, occupancy, energy, files, structure, decisions, streams)


def job_table() -> dict:
    """All jobs by name: public functions of a session and a folder that return one table and need nothing else."""
    table = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if isfunction(value) and value.__module__ == module.__name__ and not name.startswith("_"):
                form = signature(value)
                needed = [p.name for p in form.parameters.values() if p.default is p.empty]
                if needed == ["spark", "root"] and form.return_annotation == "DataFrame":
                    table[name] = value
    return table


def main() -> None:
    jobs = job_table()
    parser = argparse.ArgumentParser(prog="ligandscape")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session()
    if args.job == "hbond_report":
        counts, lifetimes = structure.pending_hbonds(spark, args.tables)
        sinks.write_hbond_series(counts, f"{args.output}/counts", "frame")
        sinks.write_lifetimes(lifetimes, args.output)
        spark.stop()
        return
    df = jobs[args.job](spark, args.tables)
    if args.job == "occupancy_report":
        sinks.write_occupancy_report(df, args.output)
    elif args.job == "decomposition_report":
        sinks.write_decomposition(df, args.output)
    elif args.job == "rmsf_report":
        sinks.write_fluctuations(df, args.output)
    elif args.job == "rmsf_by_group_report":
        groups = [r.group_id for r in df.select("group_id").distinct().collect()]
        sinks.write_group_fluctuations(df, args.output, sorted(groups))
    elif args.job == "minimum_energy_structures":
        sinks.write_structures(df, args.output)
    elif args.job == "trajectory_ingest":
        tables = Campaign(spark, args.tables)
        sinks.write_ingested(tables.coords, tables.frames, df, args.output)
    elif args.job == "binding_report":
        sinks.write_summary(energy.binding_run_counts(spark, args.tables), f"{args.output}/run_counts", ["target"])
        sinks.write_system_tables(df.withColumn("_place", F.col("term")), f"{args.output}/energies", ["_place"])
    elif args.job == "hbond_xvg_report":
        sinks.write_hbond_series(df, args.output, "line_no")
    elif args.job in ("landscape_report", "landscape_grid"):
        sinks.write_xyz(df, args.output)
    elif args.job == "topology_patch":
        sinks.write_topologies(df, args.output)
    elif args.job == "strongest_residue_summary":
        sinks.write_summary(df, args.output, ["target", "hit"])
    else:
        writer = df.write.mode("overwrite")
        if {"target", "hit"} <= set(df.columns):
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy("target", "hit")
        writer.parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
