"""Run a corpus operator with production settings on a directory of tables and write the result as Parquet."""

import argparse
import inspect

from tallyhouse.llm import queries
from tallyhouse.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: list[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    parser.add_argument("job", choices=list(JOBS))
    parser.add_argument(
        "--data",
        required=True,
        help="folder of input tables, each named <table>.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
