"""Run one of the corpus jobs on a folder of Parquet tables, and write its result."""

import argparse
from collections.abc import Sequence

from tablegap.llm.jobs import JOBS
from tablegap.plans.staging import temporary_stages
from tablegap.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="tablegap.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    with temporary_stages():
        jobs[args.job](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
