"""Run one corpus job on a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from linernotes.jobs import discover_jobs
from linernotes.llm import jobs
from linernotes.session import build_session

JOBS = discover_jobs(jobs)


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="linernotes.llm",
        description=__doc__,
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the job's rows, as Parquet")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
