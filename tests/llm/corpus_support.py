"""Edge-case test data, assertions and reference implementations for the corpus operators."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from support import get_data_dir, create_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"

# Names that the operators use for their intermediate columns.
COLLIDING_COLUMNS = (
    "key row node size count rank line offset start end index word seed rate target place list"
    " first result vector dims shard block"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n",
    "12 + 34 = 46!",
    "İ ẞ é   \U0001f600 漢字\x00 OK",
]


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, plus colliding columns."""
    padded = [(*row, None, None)[:4] for row in rows]
    return with_colliding_columns(
        create_df([(*row, len(row[1] or "")) for row in padded], DOCUMENT_SCHEMA)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each of ``COLLIDING_COLUMNS`` to ``df``, with the column name as its value."""
    return df.select("*", *[lit(name).alias(name) for name in COLLIDING_COLUMNS])


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    """Assert that the colliding columns are unchanged."""
    assert [list(row) for row in df.select(COLLIDING_COLUMNS).distinct().collect()] == [
        COLLIDING_COLUMNS
    ]


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs entirely in the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)


def load_sample_rows(scale: str, table: str) -> list[dict]:
    """Read a sample table at the given scale factor as a list of dicts."""
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()


def words_of(text: str | None) -> list[bytes]:
    """Split ``text`` on ASCII whitespace, lowercasing only ASCII letters."""
    return (text or "").encode().lower().split()


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdeghilmnorstu"
) -> str:
    """Generate ``n_words`` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
