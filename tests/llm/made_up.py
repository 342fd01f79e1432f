"""Synthetic test documents."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Documents = list[tuple[int | None, str | None]]

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "first",
        "block",
        "bucket",
        "slot",
        "size",
        "number",
        "fingerprint",
        "removed",
        "score",
    ),
    *(
        "kept",
        "n_words",
        "clean_text",
        "n_bytes",
        "shard_id",
        "leaks",
        "contaminated",
        "n_pii",
        "start",
        "a.b c",
    ),
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        letters = "".join(
            "aénstrüOlk"[int(digit)]
            for digit in str(int(vocabulary ** rng.random()) * 37)
        )
        return letters + (
            ". "
            if position == n_words - 1
            else rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
        )

    return "".join(map(generate_word, range(n_words))).strip()


def make_edge_case_documents(long_words: int = 20_000) -> Documents:
    """Build exact and near duplicates, shared passages, null/empty/long texts and null/duplicate/extreme IDs."""
    passage = generate_text(1, 60)
    original = generate_text(2, 400)
    return [
        *[(i, generate_text(i, 5 * i)) for i in range(10, 50)],
        *[
            (
                100 + offset,
                f"{generate_text(100 + offset, offset)} {passage} {generate_text(200 + offset, 9)}",
            )
            for offset in range(25)
        ],
        *[(200 + i, original) for i in range(30)],
        (300, original.replace(" ", " changed ", 1)),
        (301, original[:900] + "X" + original[900:]),
        (302, original.replace(" ", "\t \r\n")),
        (400, None),
        (401, ""),
        (402, " \n\t\x0b\x0c\r"),
        (403, "one"),
        (404, "Two WORDS"),
        (405, "😀 É ß \x00 \x1c  日本語。 " * 20),
        (406, "again " * 3000),
        (407, "x" + "again " * 50),
        (408, "a" * 70_000),
        (409, "a" * 60 + " " + "a" * 61),
        (410, generate_text(3, long_words) + " " + passage),
        *[(500, generate_text(4, 80))] * 3,
        (500, generate_text(5, 80) + " " + generate_text(4, 80)),
        (None, generate_text(6, 70)),
        (None, generate_text(6, 70) + " " + generate_text(12, 60)),
        (None, None),
        (-(2**63), generate_text(7, 60)),
        (2**63 - 2, generate_text(7, 60)),
    ]


def load_sample_documents(data_dir: str) -> Documents:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def create_documents_df(spark: SparkSession, rows: Documents) -> DataFrame:
    """Create a three-partition DataFrame from ``rows`` and add all ``CONFLICTING_COLUMNS``."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts})
    ).repartition(3)
    return docs_df.select(
        "*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMNS]
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count the occurrences of each row for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
