"""Run a built-in job: ``python -m cohortspark JOB DATA_DIR``."""

import argparse
import inspect
import json
from collections.abc import Sequence
from typing import Any

from cohortspark.jobs import discover_entry_points, required_arguments
from cohortspark.session import create_session
from cohortspark.sources.workspace import Workspace


def _parse_setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_entry_points()
    summaries = "\n".join(
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "cohortspark",
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the tables"
    )
    parser.add_argument(
        "--output-dir",
        help="where jobs keep their changes; without it the first rows are shown",
    )
    parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job argument, as JSON or text",
    )
    args = parser.parse_args(argv)

    job, job_kwargs = jobs[args.job], dict(args.set)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if unknown := set(job_kwargs) - set(accepted_params):
        parser.error(f"{args.job} takes {accepted_params}, not {sorted(unknown)}")
    if missing := set(required_arguments(job)) - set(job_kwargs):
        parser.error(f"{args.job} needs --set for {sorted(missing)}")
    job_kwargs.setdefault("output_dir", args.output_dir)

    spark = create_session(f"cohortspark {args.job}")
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output_dir:
        output_path = Workspace(spark, args.output_dir).new_folder(
            f"results/{args.job}"
        )
        result_df.write.parquet(output_path)
        print(output_path)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
