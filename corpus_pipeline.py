"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except
the last preserves its input columns. See the underlying operators for how each stage handles null text
and missing or duplicate IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tapeline.llm import decontamination, jobs, packing, pii, quality, simhash
from tapeline.llm.staging import shuffle_cleanup
from tapeline.workspace import resolve_output_folder


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest the full row in a struct so that operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unwrap_with_text(wrapped_df: DataFrame, text_col: str) -> DataFrame:
    row = col("row").withField("text", col(text_col))
    if "n_chars" in wrapped_df.schema["row"].dataType.names:
        row = row.withField("n_chars", length(text_col).cast("bigint"))
    return wrapped_df.select(row.alias("row")).select("row.*")


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate, navigation and badly punctuated lines, and drop documents that fail the quality rules."""
    return _unwrap_with_text(
        quality.assess(_wrap_rows(docs)).filter("kept"), "clean_text"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks_df = decontamination.find_leaks(
        _wrap_rows(docs), jobs.read_benchmark(spark, sf_dir)
    )
    return leaks_df.filter(~decontamination.has_benchmark_item()).select("row.*")


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with format-preserving pseudonyms."""
    return _unwrap_with_text(
        pii.pseudonymize(_wrap_rows(docs), jobs.get_pseudonym_key(spark)), "text"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their IDs."""
    return packing.pack_documents(docs, jobs.default_tokenizer_file())


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to Parquet for the next stage to read.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_folder = output_folder / name
        if not (stage_folder / "_SUCCESS").exists():
            with shuffle_cleanup(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_folder.path)
        docs = spark.read.parquet(stage_folder.path)
    return docs
