"""Run one job from the command line or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from sensorgrid import jobs
from sensorgrid.plans.facts.nightly import READERS_BY_GRAIN
from sensorgrid.runtime import build_session, log
from sensorgrid.scope import STUDY_REGION, Box, Dates
from sensorgrid.sources.store import Store

_BBOX_EDGES = ("SOUTH", "NORTH", "WEST", "EAST")
_PASSTHROUGH_OPTIONS = (
    *("grain", "all_columns", "run_date", "stored_addresses"),
    *("depth", "bins", "n_rounds", "l1", "l2", "sample_percent", "start", "every"),
)


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = [
        f"  {name}\n      {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}"
        for name in jobs.__all__
    ]
    parser = argparse.ArgumentParser(
        prog="sensorgrid",
        description=__doc__,
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=jobs.__all__, metavar="job", help="one of the jobs below")
    add("data_dir", help="the folder of the raw tables, or of the poll files to unpack")
    add("--out", help="the folder in which results are kept")
    add("--first", type=date.fromisoformat, help="the first local date to work on")
    add("--last", type=date.fromisoformat, help="the last local date to work on")
    add(
        "--hours",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="the local hours to read",
    )
    add("--grain", choices=list(READERS_BY_GRAIN), help="the fact table to read")
    add(
        "--all-columns",
        action="store_true",
        default=None,
        help="read every stored fact column",
    )
    add(
        "--run-date",
        type=date.fromisoformat,
        help="the local date on which a schedule runs",
    )
    add(
        "--fallback",
        action="append",
        help="a folder to try if --out lacks a product; repeatable",
    )
    add(
        "--stored-addresses",
        action="store_true",
        default=None,
        help="use the book in --out",
    )
    add("--depth", type=int, help="the depth of a forest's trees")
    add(
        "--bins",
        type=int,
        help="the number of bins into which a forest cuts each feature",
    )
    add("--n-rounds", type=int, help="the number of boosted trees")
    add("--l1", type=float, help="the L1 penalty on leaf values, or of the lasso")
    add("--l2", type=float, help="the L2 penalty on leaf values")
    add(
        "--sample-percent",
        type=int,
        help="the share of the rows in each round of boosting",
    )
    add(
        "--start",
        type=float,
        help="the prediction before the first round, if not the mean",
    )
    add("--every", help="keep a stream running with this interval, such as '5 minutes'")
    add(
        "--format",
        choices=["parquet", "csv", "json", "txt"],
        help="the format of the input",
    )
    add(
        "--box",
        type=float,
        nargs=4,
        metavar=_BBOX_EDGES,
        help="the area to study, or to read",
    )
    add(
        "--weather-box",
        type=float,
        nargs=4,
        metavar=_BBOX_EDGES,
        help="the area of its wind stations",
    )
    add("--zone", help="its time zone")
    add(
        "--cell-m", type=float, help="the size of its grid cells in Web Mercator metres"
    )
    add("--master", help="the Spark master, unless spark-submit names one")
    return parser


def _get_job_kwargs(
    args: argparse.Namespace, job_params: Collection[str]
) -> dict[str, Any]:
    """Build the job's keyword arguments from the options set on the command line."""
    region_overrides = {
        "box": args.box and Box(*args.box),
        "weather_box": args.weather_box and Box(*args.weather_box),
        "zone": args.zone,
        "cell_m": args.cell_m,
    }
    region_overrides = {
        name: value for name, value in region_overrides.items() if value is not None
    }
    job_kwargs = {
        "box": region_overrides.pop("box", None) if "box" in job_params else None,
        "region": (
            replace(STUDY_REGION, **region_overrides) if region_overrides else None
        ),
        "dates": Dates(args.first, args.last) if args.first or args.last else None,
        "hours": args.hours and tuple(args.hours),
        "fallbacks": args.fallback,
        "fmt": args.format,
    } | {name: getattr(args, name) for name in _PASSTHROUGH_OPTIONS}
    return {name: value for name, value in job_kwargs.items() if value is not None}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    job_params = inspect.signature(job).parameters
    try:
        job_kwargs = _get_job_kwargs(args, job_params)
    except ValueError as error:
        parser.error(str(error))
    if unsupported := [name for name in job_kwargs if name not in job_params]:
        parser.error(f"{args.job} takes no {', '.join(unsupported)}")

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master)
    if "out_dir" in job_params:
        result = job(spark, args.data_dir, args.out, **job_kwargs)
    else:
        result = job(spark, args.data_dir, **job_kwargs)
        if args.out:
            result = Store(spark, args.out).publish(args.job, result)
    result.show()
