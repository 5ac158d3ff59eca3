"""Small synthetic corpora and reference implementations for testing the operators."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import docketry.llm

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "ba be bo da de di ka ki ko la le lu ma mi mo na ne nu ra ri ro sa se ta ti to".split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).strip()


# Nulls, blank texts, a very long text, one very long word, and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (None, "a text without an id"),
    (None, None),
    (9004, prose(9004, 60_000)),
    (9005, "x" * 200_000),
    (9006, "twice the same row 😀"),
    (9006, "twice the same row 😀"),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("extra") for name in column_names.split()})


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_reference_sql(name: str, **tables: pa.Table) -> Counter:
    """Run the packaged query ``<name>.sql`` in DuckDB and return its rows as a multiset."""
    with duckdb.connect() as conn:
        for table_name, arrow_table in tables.items():
            conn.register(table_name, arrow_table)
        query = Path(docketry.llm.__file__).with_name(f"{name}.sql").read_text()
        return Counter(conn.sql(query).fetchall())


def count_held_out_predictions(
    scores: DataFrame, data_dir: str, label_column: str
) -> Counter:
    """Return the confusion matrix of the held-out documents as (label, prediction) counts."""
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", label_column))
    held_out = scores.where("held_out").collect()
    return Counter(
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
