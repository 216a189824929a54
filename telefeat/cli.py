"""Command line: run one named job over a folder of source tables.

    python -m telefeat <job> <base_dir> [--out PATH] [--show N] [--state PATH]

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
Jobs that continue from earlier runs keep their ledger, appended rows or checkpoints under ``--state``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from telefeat.plans import (
    audits,
    cancellations,
    churn,
    drift,
    estimates,
    exports,
    extracts,
    features,
    history,
    landing,
    ledger,
    maintenance,
    quality,
    refresh,
    store,
)
from telefeat.streaming import billing as billing_streams
from telefeat.streaming import changes, export

MODULES = (audits, cancellations, churn, drift, estimates, exports, extracts, features, history, landing, ledger, maintenance, quality, refresh,
           store, billing_streams, changes, export)
# Every function <name>_job(spark, base_dir) of these modules is the job <name>.
JOBS = {
    name.removesuffix("_job"): job
    for module in MODULES for name, job in vars(module).items() if name.endswith("_job")
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="telefeat", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir", help="folder holding <table>.parquet for each source table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--state", help="lasting folder from which the next run continues")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    if args.state and "state_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no state")

    from telefeat.session import build_session

    spark = build_session(args.master or "local[*]")
    df = job(spark, args.base_dir, **({"state_dir": args.state} if args.state else {}))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
