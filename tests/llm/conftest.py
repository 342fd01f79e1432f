import pytest

from tests.llm.made_up import Documents, make_edge_case_documents, load_sample_documents


@pytest.fixture(scope="session")
def corpora(sample_dir) -> dict[str, Documents]:
    return {
        "odd": make_edge_case_documents(),
        "empty": [],
        "blank": [(1, None), (2, "")],
        "sample": load_sample_documents(sample_dir),
    }


@pytest.fixture
def as_if_huge(monkeypatch) -> None:
    """Force the large-corpus code paths: many blocks, multi-hop shuffles, skewed buckets and no memory mapping."""
    monkeypatch.setattr("tapeline.llm.blocks.BLOCK_BYTES", 10_000)
    monkeypatch.setattr("tapeline.llm.parcels.FAN_OUT", 2)
    monkeypatch.setattr("tapeline.llm.suffix_dedup.CROWDED_BUCKET", 6)
    monkeypatch.setattr("tapeline.llm.lookups.MAX_MAPPED_BYTES", 0)
    monkeypatch.setattr("tapeline.llm.simhash.LINKS_PER_TASK", 0)
