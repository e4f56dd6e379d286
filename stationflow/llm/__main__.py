"""Runs a corpus plan and writes its report: ``python -m stationflow.llm PLAN DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from stationflow.cli.options import add_choice
from stationflow.llm import plans
from stationflow.session import build_session
from stationflow.storage.scratch import scratch_scope

PLANS = {
    name: function
    for name, function in inspect.getmembers(plans, inspect.isfunction)
    if function.__module__ == plans.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m stationflow.llm", description="Reports on a text corpus."
    )
    add_choice(parser, "plan", PLANS)
    parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    parser.add_argument("output", help="new Parquet folder for the report")
    args = parser.parse_args(argv)
    with scratch_scope():
        PLANS[args.plan](
            build_session(f"stationflow {args.plan}"), args.data_dir
        ).write.parquet(args.output)


if __name__ == "__main__":
    main()
