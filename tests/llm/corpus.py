"""Small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from saleclock.catalog import get_reference_sql
from saleclock.operators.reshape import create_literal_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_NAMES = (
    "row doc variant spans rest size copies root place stream block order first count kept key"
    " header digest vector zone shard n_words ids a.b"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random letters and stop words that pass the quality rules."""
    rng = random.Random(seed)

    def generate_word(index: int) -> str:
        letters = "".join(rng.choices("abcdefghijklmnoprstuvwé", k=rng.randint(4, 9)))
        return "the" if index % 4 == 0 else letters + ".\n" * (index % 22 == 21)

    return " ".join(map(generate_word, range(num_words)))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  TWO\tthree",
    "one two three",
    "ÉTÉ à Zürich 東京 🙂\x00 end\x85next",
    "ab " * 400,
    "z" * 3000,
    generate_prose(900, 60_000),
]


def documents(spark: SparkSession, rows: list[tuple], extra_ddl: str = "") -> DataFrame:
    """Build a three-partition DataFrame of `doc_id`, `text` and any columns in `extra_ddl`."""
    return create_literal_df(
        spark, rows, f"doc_id long, text string{extra_ddl}"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_NAMES})


def run_reference_query(job: str, data_dir: str, table: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(get_reference_sql(job)).to_arrow_table()
