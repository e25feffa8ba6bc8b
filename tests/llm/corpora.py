"""Small synthetic text corpora for tests."""

import random
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Input column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "id",
    "size",
    "hash",
    "words",
    "node",
    "count",
    "start",
    "root",
    "address",
    "a.b",
)

Rows = list[tuple]


def make_random_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> Rows:
    """Return (ID, text) rows covering nulls, blanks, a very long text and word, duplicate IDs and duplicate rows."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "12 345 !?",
        "a\x00b  É É é 😀 𝔘",
        make_random_text(9001, 30_000),
        "z" * 5000,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_rows = 2 * [(first_id + 50, make_random_text(9002, 60))]
    duplicate_id_rows = [
        (first_id + 51, make_random_text(seed, 40)) for seed in (9003, 9004)
    ]
    return [
        *rows,
        *duplicate_rows,
        *duplicate_id_rows,
        (None, make_random_text(9005, 40)),
        (None, None),
    ]


def make_corpus_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a DataFrame with at most three partitions, adding extra columns to test for name collisions."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    df = spark.createDataFrame(table, spark_schema).coalesce(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_and_verify(result_df: DataFrame, expected_rows: Sequence[tuple]) -> list:
    """Collect an operator's output, asserting that it preserves the expected rows and their extra columns."""
    actual_rows = result_df.collect()
    assert sorted(
        (tuple(row[: len(expected_rows[0])]) for row in actual_rows), key=repr
    ) == sorted(expected_rows, key=repr)
    assert all(
        row[name] == "extra" for row in actual_rows for name in CONFLICTING_COLUMNS
    )
    return actual_rows


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
