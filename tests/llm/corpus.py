"""Small test corpora. All text is synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import records

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "group",
    "range",
    "before",
    "word",
    "ids",
    "position",
    "digest",
    "site",
    "fingerprint",
    "draw",
    "weight",
    "lines",
    "fit",
    "_salt",
    "a.b c",
)


def generate_text(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ner tus ba ri on the ing é ül".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_document(doc_id: int | None, text: str | None, source="a", lang="en") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\r\n\x0b\x0c"),
        make_document(4, "one"),
        make_document(5, generate_text(5), source=None, lang=None),
        *[make_document(6, generate_text(6), source="b")] * 3,
        make_document(7, generate_text(7)),
        make_document(7, generate_text(8), source="b"),
        make_document(None, generate_text(6)),
        make_document(None, generate_text(9)),
        make_document(None, None, source=None, lang=None),
        make_document(-8, generate_text(5).replace(" ", " \n")),
        make_document(9, generate_text(10, 30_000)),
        make_document(
            10,
            "It's 12,345.6 ÉTÉ e\u0301. ΟΔΟΣ İ 日本語 😀\u00a0\u2003x\x00y\x1c z\x85...",
        ),
        make_document(
            11,
            "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>. don't ,x.y,'s  \u00a0  w\n",
        ),
    ]


def make_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMA))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def check_and_drop_conflicting_columns(df: DataFrame) -> list[dict]:
    """Assert that the conflicting columns are unchanged and return the rows without them."""
    rows = records(df)
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def write_documents(
    folder: Path, rows: Sequence[dict], table_name: str = "documents"
) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMA), folder / f"{table_name}.parquet"
    )
    return str(folder)


def stored(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_test_data_dir(scale_factor: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return records(pa.table(connection.sql(statement)))


def ids(rows: Iterable[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def connected_component_ids(
    rows: Sequence[dict], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{i} for i in range(len(rows))]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for i in merged:
            components[i] = merged
    return [
        min({rows[i]["doc_id"] for i in component} - {None}, default=None)
        for component in components
    ]
