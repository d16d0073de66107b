"""Command line: list the jobs, or run one over a folder of tables.

    python -m riderisk list
    python -m riderisk run trip_pricing /data/tables --show 20
    python -m riderisk run station_risk_scores /data/tables --out /data/out/station_risk

or take raw files to priced rides, or repeat some of the stages with the tables saved before:

    python -m riderisk build /data/model --archives "/raw/*.zip" --crash-csv /raw/crashes.csv --vehicle-csv /raw/vehicles.csv
    python -m riderisk build /data/model --stages station_risk prices --radius 300
"""

from __future__ import annotations

import argparse
from dataclasses import fields

from riderisk.plans import JOBS
from riderisk.plans.premium_run import STAGES, PremiumRun, run_stages
from riderisk.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="riderisk")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding trips.parquet, crashes.parquet, crash_vehicles.parquet")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; defaults to the cluster setting")
    build = sub.add_parser("build", help="take raw ride archives and collision exports to priced rides")
    build.add_argument("out", help="folder of the saved tables")
    build.add_argument("--stages", nargs="+", choices=list(STAGES), default=list(STAGES), help="stages to run; all by default")
    build.add_argument("--master", help="Spark master, e.g. local[8]; defaults to the cluster setting")
    options = [f for f in fields(PremiumRun) if f.name not in ("spark", "out")]
    for option in options:
        kind = str if option.default is None else type(option.default)
        build.add_argument(f"--{option.name.replace('_', '-')}", type=kind, default=option.default)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    spark = build_session(args.master)
    if args.command == "build":
        run = PremiumRun(spark, args.out.rstrip("/"), **{o.name: getattr(args, o.name) for o in options})
        run_stages(run, args.stages).show(truncate=False)
        return
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
