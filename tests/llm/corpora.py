"""Small synthetic corpora for the tests."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "version",
    "node",
    "spans",
    "kept",
    "score",
    "tokens",
    "order",
    "start",
    "_salt",
    "a.b",
]
SYLLABLES = ["ka", "lo", "mi", "ren", "ta", "vo", "ñu", "sel", "dra", "pi"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random words of one to three syllables; shorter words recur more often."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def make_edge_case_texts(rng: random.Random) -> list[str | None]:
    """Return null and blank texts, non-ASCII scripts and spaces, a huge word and a very long text."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "日本語 テキスト 🙂 É\x00\x1f\x85e",
        "z" * 100_000,
        generate_text(rng, 60_000),
    ]


def make_edge_case_rows(rng: random.Random) -> list[tuple]:
    """Return rows covering the edge-case texts, three identical rows, two texts sharing an id, and null ids."""
    duplicate_text = generate_text(rng, 70)
    rows = [(9000 + i, text) for i, text in enumerate(make_edge_case_texts(rng))]
    return (
        rows
        + [(9100, duplicate_text)] * 3
        + [
            (9101, generate_text(rng, 60)),
            (9101, generate_text(rng, 60)),
            (None, generate_text(rng, 60)),
            (None, None),
        ]
    )


def documents(
    spark: SparkSession,
    rows: list[tuple],
    extra_schema: str = "",
    clashing: bool = True,
) -> DataFrame:
    docs = spark.createDataFrame(rows, "doc_id long, text string" + extra_schema)
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS if clashing]
    )


def assert_passed_through(result: DataFrame, *output_cols: str) -> None:
    """Assert that the conflicting columns pass through unchanged, except those in ``output_cols``."""
    passthrough_cols = [
        F.col(f"`{name}`") for name in CONFLICTING_COLUMNS if name not in output_cols
    ]
    assert len(set(result.columns)) == len(result.columns)
    assert {
        value
        for row in result.select(*passthrough_cols).distinct().collect()
        for value in row
    } <= {"mine"}


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    result = connection.execute(statement)
    return [column[0] for column in result.description], result.fetchall()


def find_connected_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node id in each node's connected component."""
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots
