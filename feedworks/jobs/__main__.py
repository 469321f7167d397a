"""List the built-in jobs, describe a job, or run it on an extract."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedworks.jobs import (
    columns,
    configuration,
    entities,
    gold,
    hourly,
    ingestion,
    learning,
    maintenance,
    profiles,
    quality,
    runs,
    streams,
)
from feedworks.runtime import create_session_builder

_LOAD_MODULES = (
    configuration,
    columns,
    ingestion,
    entities,
    runs,
    hourly,
    maintenance,
    streams,
)
_ANALYSIS_MODULES = (quality, profiles, gold, learning)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _LOAD_MODULES + _ANALYSIS_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="python -m feedworks.jobs", description=__doc__
    )
    parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")
    parser.add_argument("extract", nargs="?", help="folder of the Parquet tables")
    parser.add_argument(
        "--output", help="new folder for the result, instead of showing its start"
    )
    args = parser.parse_args(argv)

    if args.job is None:
        for name, job in jobs.items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")
    elif args.extract is None:
        print(inspect.getdoc(jobs[args.job]))
    else:
        result_df = jobs[args.job](
            spark or create_session_builder().getOrCreate(), args.extract
        )
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
