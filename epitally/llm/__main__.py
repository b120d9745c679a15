"""Run one corpus query on a folder of Parquet tables, and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from epitally.llm import queries
from epitally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query. Each ``queries`` function taking ``data_dir`` is a subcommand."""
    parser = argparse.ArgumentParser(prog="python -m epitally.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        parameters = inspect.signature(query).parameters.values()
        if [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]:
            command = commands.add_parser(name, help=query.__doc__)
            command.add_argument(
                "data_dir", help="folder with one <name>.parquet per table"
            )
            command.add_argument("result", help="new folder for the result")
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
