"""Ingest the browser's raw JSON Lines log files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from pitchlake.functions.json import is_json
from pitchlake.operators.keyed import flag_presence, not_in
from pitchlake.schemas import TABLE_SCHEMAS
from pitchlake.sources.tables import write_split_tables
from pitchlake.traffic.entries import parse_entries
from pitchlake.workspace import release_staged, stage

# Adjacent entries in a capture are similar, so keeping them together improves compression.
_ENTRIES_PER_CHUNK = 256


class LoadedLog(NamedTuple):
    """Output tables of a log load. ``copies`` counts each entry's occurrences in the input."""

    log: DataFrame
    quarantine: DataFrame

    def summary(self) -> DataFrame:
        """Count distinct entries and duplicates per run and verdict."""
        all_entries = self.log.withColumn("verdict", lit("ok")).unionByName(
            self.quarantine
        )
        return all_entries.groupBy("run_id", "verdict").agg(
            count("*").alias("entries"), F.sum(col("copies") - 1).alias("repeats")
        )


def load_log_files(input_path: str, captures: DataFrame, location: str) -> LoadedLog:
    """Deduplicate and validate log entries, write the valid ones and quarantine the rest.

    Failure verdicts, in order of precedence: 'bad_line' (a corrupt record; the raw line is kept as
    the message), 'bad_json', 'no_params', 'no_method', 'unknown_capture'.

    Input files may be compressed. Unknown captures are identified first, using only their ids. As
    long as there are few of them, messages are shuffled once, regardless of the capture count.
    """
    raw_log = captures.sparkSession.read.json(
        input_path,
        schema=f"{TABLE_SCHEMAS['network_log']}, bad_line string",
        columnNameOfCorruptRecord="bad_line",
    )
    columns = raw_log.columns[:-1]
    unknown_ids = stage(
        not_in(raw_log.select("capture_id").distinct(), captures, ["capture_id"])
    )
    chunk_id = expr(
        f"coalesce(pos DIV {_ENTRIES_PER_CHUNK}, xxhash64(message, bad_line))"
    )
    entries = (
        raw_log.withColumn("stretch", chunk_id)
        .repartition("capture_id", "stretch")
        .groupBy(*raw_log.columns, "stretch")
        .agg(count("*").alias("copies"))
    )
    flagged = flag_presence(
        parse_entries(entries), unknown_ids, ["capture_id"], "unknown"
    )
    parse_error = when(is_json(col("message")), "no_params").otherwise("bad_json")
    verdict = (
        when(col("bad_line").isNotNull(), "bad_line")
        .when(~col("readable"), parse_error)
        .when(col("method").isNull(), "no_method")
        .when(col("unknown") | isnull("capture_id"), "unknown_capture")
        .otherwise("ok")
    )
    tables = write_split_tables(
        flagged.withColumns(
            {"verdict": verdict, "message": coalesce("bad_line", "message")}
        ),
        location,
        when(col("verdict") == "ok", "log").otherwise("quarantine"),
        {"log": [*columns, "copies"], "quarantine": [*columns, "copies", "verdict"]},
    )
    release_staged(unknown_ids)
    return LoadedLog(**tables)
