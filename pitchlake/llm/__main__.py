"""Run one corpus query from the command line."""

import argparse

from pitchlake.llm import queries
from pitchlake.session import build_session

parser = argparse.ArgumentParser(prog="python -m pitchlake.llm", description=__doc__)
parser.add_argument("name", choices=queries.__all__)
parser.add_argument("--data", required=True, help="folder of NAME.parquet input tables")
parser.add_argument("--output", required=True, help="new Parquet folder for the result")
parser.add_argument("--master", help="Spark master, unless spark-submit sets it")

if __name__ == "__main__":
    options = parser.parse_args()
    query = getattr(queries, options.name)
    query(build_session(options.master), options.data).write.parquet(options.output)
