"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.operators.frames import create_literal_df

SYLLABLES = "ba de fi go hu ja ke li mo nu pa ré si to vu wa xe yo zü qui".split()
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "score kept digest row node leaks spans key position shard slot locator _salt _metadata text_hash".split()
# Force small tables through the code paths meant for large inputs.
LARGE_INPUT_CONF = {
    "spark.acequia.llm.maxBroadcastKeys": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def random_words(seed: int, count: int) -> list[str]:
    """Generate a random word sequence that is unlikely to occur with any other seed."""
    rng = Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(seed: int, count: int = 60) -> str:
    """Generate `count` random words, grouped into ten-word sentences."""
    words = random_words(seed, count)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, null IDs, a duplicate row, and an ID with two texts."""
    duplicate = (904, random_prose(904))
    blanks = [(900, None), (901, ""), (902, " \t\n"), (None, None)]
    return [
        *blanks,
        (903, random_prose(903, 40_000)),
        duplicate,
        duplicate,
        (None, random_prose(905)),
        (906, "😀"),
        (906, random_prose(906)),
    ]


def documents(spark: SparkSession, rows: list[tuple] | dict) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus columns that collide with the operators' internal names."""
    df = create_literal_df(
        spark,
        rows.items() if isinstance(rows, dict) else rows,
        "doc_id bigint, text string",
    )
    return df.coalesce(2).withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("mine"))
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by `repr` so that nulls can be compared."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def run_duckdb(statement: str, **tables: DataFrame) -> pa.Table:
    """Run a SQL statement in DuckDB against the given DataFrames and return an Arrow table."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(statement))
