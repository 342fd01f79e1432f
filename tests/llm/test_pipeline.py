"""End-to-end pipeline test on synthetic documents designed to exercise every stage."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tapeline.llm.jobs import default_tokenizer_file
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

# Synthetic benchmark item and email address.
ITEM = generate_text(800, 30)
ADDRESS = "kim@example.org"

PLANTED_DOCUMENTS = [
    (1, generate_text(801, 200)),
    (2, "Too short."),
    (3, " | ".join(generate_text(803, 200).split())),
    (4, generate_text(801, 200) + "\nAll rights reserved."),
    (5, f"{generate_text(805, 100)} {ITEM.upper()} {generate_text(806, 100)}"),
    (6, f"Home | Shop | Help\nWrite to {ADDRESS} now. {generate_text(807, 200)}"),
]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "rows",
    [PLANTED_DOCUMENTS + make_edge_case_documents()[:-2], []],
    ids=["odd", "empty"],
)
def test_pipeline_applies_all_stages_and_skips_them_on_rerun(
    spark, tmp_path, folder, rows
):
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), folder.path)

    expected_ids_by_stage = [{1, 4, 5, 6}, {1, 5, 6}, {1, 6}, {1, 6}]
    for (stage_name, _), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        stage_df = spark.read.parquet((folder / stage_name).path)
        stage_rows = stage_df.collect()
        assert stage_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in stage_rows} & set(range(10)) == (
            expected_ids if rows else set()
        )
        assert all(
            row.n_chars == len(row.text)
            and {row[column] for column in CONFLICTING_COLUMNS} == {"theirs"}
            for row in stage_rows
        )
    assert not any(ADDRESS in row.text or "Shop" in row.text for row in stage_rows)

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    tokenized_docs = []
    for chunk in sorted(packed_df.collect()):
        tokenized_docs += [[chunk.doc_id]] * (chunk.start == 0)
        tokenized_docs[-1] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert to_multiset(tokenized_docs) == to_multiset(
        (row.doc_id, *tokenizer.encode(row.text, add_special_tokens=False).ids, 1)
        for row in stage_rows
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), folder.path).inputFiles()
        == packed_df.inputFiles()
    )
