"""Runs a ready-made job on a corpus."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tableferry.cli import discover_jobs, present
from tableferry.llm import jobs
from tableferry.session import get_configured_session, get_local_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    jobs_by_name = discover_jobs(jobs)
    parser = argparse.ArgumentParser(
        prog="tableferry.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:25}{job.__doc__.splitlines()[0]}"
            for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, rows are shown",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, tuned for this many cores",
    )
    args = parser.parse_args(argv)
    spark = get_local_session(args.local) if args.local else get_configured_session()
    present(jobs_by_name[args.job](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
