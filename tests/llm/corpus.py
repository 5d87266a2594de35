"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.sources.tables import create_local_table, table_path

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = [
    "an",
    "ber",
    "ché",
    "do",
    "el",
    "fu",
    "gra",
    "hi",
    "ño",
    "ka",
    "lum",
    "mi",
    "or",
    "pe",
    "st",
    "tion",
]
COMMON_WORDS = ["the", "of", "and", "to", "in", "a"]
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id digest content salt lane lanes n_rows words size unit scan start starts node seed position "
    "carried_0 Score spans kept items labels secrets fingerprint component_id shard slot copies target a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        is_common = rng.random() < 0.25
        word = (
            rng.choice(COMMON_WORDS)
            if is_common
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        )
        words.append(word + rng.choice([""] * 10 + [",", "."]))
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "😀 é 中文\x00x",
        generate_text(-1, 70_000),
    ]
    duplicate_row = (first_id + 100, generate_text(-200, 60))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 100, generate_text(-300, 60)),
        (None, generate_text(-400, 60)),
        (None, None),
    ]


def create_documents_df(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame from the given rows."""
    return create_local_table(spark, rows, schema).repartition(3)


def add_conflicting_columns(df):
    """Add a string column for each conflicting name, with the column name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(result_df, *output_columns: str) -> None:
    """Assert that each output column appears once, replacing any same-named input, and the other conflicting columns are unchanged."""
    assert [
        name.lower() for name in result_df.columns if name.lower() in output_columns
    ] == list(output_columns)
    row = result_df.first()
    assert all(
        row[name] == name
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in output_columns
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_data_dir(data_dir, **tables: dict) -> str:
    """Write each table (a mapping of column name to values) as Parquet and return the data directory path."""
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), table_path(str(data_dir), name))
    return str(data_dir)
