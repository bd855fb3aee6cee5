"""Run one job over a data folder and print a sample: ``python -m ticklake.plans <job> <folder>``."""

import sys

from ticklake.plans import JOBS
from ticklake.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) != 2 or argv[0] not in JOBS:
        print("usage: python -m ticklake.plans <job> <folder>\njobs: " + ", ".join(sorted(JOBS)))
        return 2
    spark = build_session()
    JOBS[argv[0]](spark, argv[1]).show(20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
