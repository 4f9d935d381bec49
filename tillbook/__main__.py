"""Run one job over a data folder and print its first rows.

    python -m tillbook JOB DATA_DIR [--show N] [--master local[8]]
"""

from __future__ import annotations

import argparse

from tillbook.jobs import JOBS
from tillbook.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="tillbook")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(args.master)
    JOBS[args.job](spark, args.data_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
