"""Jobs that apply the text operators to the ``documents`` and ``benchmark`` tables of a data folder.

Most jobs return per-document metrics and checksums instead of the text, for auditing a run.
"""

import logging
import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    when,
)

from tapeline.llm import decontamination, packing, pii, quality, sharding, simhash
from tapeline.llm.columns import words
from tapeline.llm.ngram_counts import train_language_model
from tapeline.llm.substring_dedup import remove_repeated_passages
from tapeline.llm.suffix_dedup import remove_seen_bytes
from tapeline.workspace import Folder, resolve_output_folder

log = logging.getLogger(__name__)

KEY_SETTING = "spark.tapeline.pseudonym.secret"

# Reference SQL implementation of ``dedupe_passages``, used by the tests.
REPEATED_PASSAGES_SQL = files(__package__).joinpath("repeated_passages.sql").read_text()

_INSECURE_DEMO_KEY = "for trials only"
_SMALL_FILE_BYTES = 64 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. A single small file is repartitioned, since one task would read all of it."""
    table = Folder(spark, data_dir) / "documents.parquet"
    docs = spark.read.parquet(table.path)
    if table.is_file() and table.size() < _SMALL_FILE_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet((Folder(spark, data_dir) / "benchmark.parquet").path)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the session's ``KEY_SETTING``, or warn and fall back to the insecure demo key."""
    if not (key := spark.conf.get(KEY_SETTING, None)):
        log.warning("%s is not set, so anybody can undo these pseudonyms", KEY_SETTING)
    return key or _INSECURE_DEMO_KEY


def _total_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def score_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on six sevenths of the documents, then score all documents."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(
        docs.filter(~is_held_out),
        resolve_output_folder(spark, out_dir) / "language_model",
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return each chunk with a checksum of its token ids."""
    chunks_df = packing.pack_documents(
        read_documents(spark, data_dir), tokenizer_file or default_tokenizer_file()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, counts of lines removed by cleaning, and whether it is kept."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    removed_line_cols = [f"n_{issue}_lines" for issue in quality.LINE_ISSUES]
    return quality.assess(read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, *removed_line_cols, "lost_chars"
    )


def dedupe_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document; return per-document removal counts and checksums."""
    return remove_seen_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms."""
    pseudonymized_df = pii.pseudonymize(
        read_documents(spark, data_dir), get_pseudonym_key(spark)
    )
    return pseudonymized_df.select("doc_id", "text", "n_pii", "pii_kinds")


def dedupe_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return per-document removal counts and checksums."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        sha2(concat_ws(" ", words(col("text"))), 256).alias("kept_sha256"),
    )


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 16 MiB and return each document's shard assignment."""
    assignments_df = sharding.write_shards(
        read_documents(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return assignments_df.select("doc_id", "shard_id", "hash_prefix", "n_bytes")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and minimum edit distance.

    Short items also count as contamination, but their ids are reported in a separate column.
    """
    leaks_df = decontamination.find_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return leaks_df.select(
        "doc_id",
        decontamination.has_benchmark_item().alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        when(size("short_item_ids") > 0, 0)
        .otherwise(array_min("leaks.edits"))
        .alias("fewest_edits"),
        "short_item_ids",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near-duplicates."""
    groups_df = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))
