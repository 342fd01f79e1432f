"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms").

To find fingerprints within a small Hamming distance, each is mapped to a grid point whose coordinates
are the popcounts of its segments. Flipping a bit moves the point by one step, so the Manhattan distance
between two points is a lower bound on the Hamming distance. Two points are within a given distance if
and only if some grid cell is within half that distance of both. Joining on these cells implements a
range join, and the few candidate pairs it produces are then verified by exact Hamming distance.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    expr,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from tapeline.llm.columns import document_key, qualified_columns, text_or_empty
from tapeline.llm.staging import shuffle_cleanup, staged
from tapeline.operators.components import connected_components
from tapeline.operators.joins import join_summary
from tapeline.shipping import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# With 32 segments of 2 bits, about one in 10^10 pairs of unrelated fingerprints shares a cell.
SEGMENT_BITS = 2

# Graphs with up to this many edges (16 MB) are processed in a single task instead of with iterative shuffles.
LINKS_PER_TASK = 1 << 20

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def _fingerprint_column(text: Column, shingle_words: int) -> Column:
    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [fingerprint(value.as_py(), shingle_words) for value in texts],
                pa.int64(),
            )

    return arrow_udf(fingerprint_batches, "bigint")(text.cast("binary"))


def _segment_popcounts(bits: Column, segment_bits: int) -> Column:
    """Return the popcount of each segment, packed into a bigint at that segment's bit offset."""
    point = lit(0).cast("bigint")
    for shift in range(0, 64, segment_bits):
        count = bit_count(
            shiftrightunsigned(bits, shift).bitwiseAND((1 << segment_bits) - 1)
        )
        point = point.bitwiseOR(shiftleft(count.cast("bigint"), shift))
    return point


def _expand_neighbour_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Pair each ``fingerprint`` with every ``cell`` within Manhattan distance ``radius`` of its own."""
    moves = [
        (0, 0),
        *((shift, step) for shift in range(0, 64, segment_bits) for step in (-1, 1)),
    ]
    moves = array(
        *[
            struct(lit(shift).alias("shift"), lit(step).alias("step"))
            for shift, step in moves
        ]
    )
    for iteration in range(radius):
        points = (
            points.select("*", inline(moves))
            .withColumn(
                "count",
                expr(f"shiftrightunsigned(cell, shift) & {(1 << segment_bits) - 1}"),
            )
            .filter((col("count") + col("step")).between(0, segment_bits))
            .selectExpr(
                "fingerprint", "cell ^ shiftleft(count ^ (count + step), shift) AS cell"
            )
        )
        if iteration:
            points = points.distinct()
    return points


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``."""
    if segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError("a segment has 2, 4, 8, 16 or 32 bits")
    points = fingerprints.select(
        "fingerprint",
        _segment_popcounts(col("fingerprint"), segment_bits).alias("cell"),
    )
    left = _expand_neighbour_cells(
        points, max_distance // 2, segment_bits
    ).withColumnRenamed("fingerprint", "a")
    right = _expand_neighbour_cells(
        points, (max_distance + 1) // 2, segment_bits
    ).withColumnRenamed("fingerprint", "b")
    # Force a sort-merge join: Spark's size estimate misses the cell expansion, so it might broadcast one side.
    candidates = left.join(right.hint("merge"), "cell")
    return (
        candidates.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, (a, b) = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        roots = roots[roots]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. A root's own row may be omitted."""
    if edges.count() <= LINKS_PER_TASK:
        return edges.coalesce(1).mapInArrow(_union_find, "node bigint, root bigint")
    with shuffle_cleanup(edges.sparkSession):
        return connected_components(edges)


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document ``key`` and ``fingerprint``, with the smallest key in its group as ``first``."""
    ship_package(docs.sparkSession)
    fingerprint_col = _fingerprint_column(text_or_empty(), shingle_words)
    fingerprinted = staged(
        docs.select(
            document_key(docs).alias("key"), fingerprint_col.alias("fingerprint")
        )
    )
    # Deduplicate by fingerprint so exact copies of a text enter the pair search only once.
    distinct_fingerprints = staged(
        fingerprinted.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    roots = _find_connected_components(
        staged(find_close_pairs(distinct_fingerprints, max_distance))
    )
    members = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    representatives = join_summary(
        members, members.groupBy("root").agg(F.min("key").alias("first")), ["root"]
    )
    return fingerprinted.join(
        representatives.select("fingerprint", "first"), "fingerprint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for each row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits share an edge, and each group is
    a connected component. The search is exact, so no edge is missed.

    Null text is treated as empty. Each row is fingerprinted independently, even if its id is duplicated. Null ids
    are grouped normally, but ``component_id`` is null only if all ids in the group are. Other columns are ignored.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``near_duplicate_groups``, preserving all columns.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    representatives = staged(
        _with_group_representative(docs, shingle_words, max_distance)
        .select("first")
        .distinct()
    )
    keyed = docs.select(
        document_key(docs).alias("first"), struct(*qualified_columns(docs)).alias("row")
    )
    return (
        keyed.dropDuplicates(["first"]).join(representatives, "first").select("row.*")
    )
