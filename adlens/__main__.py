"""Run one job from the command line: ``python -m adlens <job> <data_dir> [--master local[8]]``.

The job's result is written by the job itself (see ``adlens.session.work_root``);
this prints the row count and the first rows.
"""

from __future__ import annotations

import argparse

from adlens.jobs import JOBS
from adlens.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="adlens", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=10)
    args = parser.parse_args()
    spark = build_session(f"adlens-{args.job}", master=args.master)
    df = JOBS[args.job](spark, args.data_dir)
    print(f"{args.job}: {df.count()} rows")
    df.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
