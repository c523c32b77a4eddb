"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any

from tableferry.destination import Destination
from tableferry.execution import WorkFolder
from tableferry.plans import Job, find_jobs
from tableferry.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process's command-line arguments."""
    jobs = find_jobs()
    parser = _build_parser(sorted(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(_format_job_summary(jobs[name]) for name in sorted(jobs)))
        return

    job = jobs[args.job]
    accepts_target = "target" in inspect.signature(job).parameters
    if args.destination and not accepts_target:
        parser.error(f"{args.job} only reads, so it takes no destination")
    try:
        settings = _parse_settings(job, json.loads(args.settings))
    except (TypeError, ValueError) as error:
        parser.error(f"--settings: {error}")
    spark = build_session()
    if accepts_target:
        settings["target"] = Destination(spark, args.destination, args.now)
    with WorkFolder(spark):
        job(spark, args.data, **settings).show(args.show)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tableferry", description="Run incremental sync jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and their settings")
    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--destination", help="the folder to sync into (default: a new scratch folder)"
    )
    run_parser.add_argument(
        "--now",
        type=_instant,
        default=datetime.now(UTC),
        help="the run time, in ISO 8601",
    )
    run_parser.add_argument(
        "--settings",
        default="{}",
        help="a JSON object; times in ISO 8601 and durations in seconds",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="how many rows to show"
    )
    return parser


def _format_job_summary(job: Job) -> str:
    return f"{job.__name__}({', '.join(_get_default_settings(job))})\n    {inspect.getdoc(job).splitlines()[0]}"


def _get_default_settings(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.items()
    return {
        name: param.default
        for name, param in parameters
        if param.default is not param.empty and name != "target"
    }


def _parse_settings(job: Job, overrides: dict[str, Any]) -> dict[str, Any]:
    defaults = _get_default_settings(job)
    if unknown := sorted(set(overrides) - set(defaults)):
        raise ValueError(f"{job.__name__} has no setting {', '.join(unknown)}")
    return {
        name: _coerce_to_default_type(defaults[name], overrides[name])
        for name in overrides
    }


def _coerce_to_default_type(default: Any, value: Any) -> Any:
    """Convert a JSON value to the type of a setting's default."""
    match default:
        case datetime():
            return _instant(value)
        case date():
            return date.fromisoformat(value)
        case timedelta():
            return timedelta(seconds=value)
        case tuple():
            return tuple(
                _coerce_to_default_type(default[0], item)
                for item in (value if isinstance(value, list) else [value])
            )
        case int() | str() | dict() if not isinstance(value, type(default)):
            raise TypeError(f"expected a value like {default!r}, not {value!r}")
    return value


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
