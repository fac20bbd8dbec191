"""Test that each stage drops exactly the documents injected for it. The toxic term is synthetic."""

import pytest

import corpus_pipeline
from coinmill.llm.corpus import SCHEMAS
from coinmill.operators.python_rows import create_small_df
from coinmill.runtime import materialize_as_parquet
from tests.llm.corpora import documents, edge_case_docs, generate_prose
from tests.support import assert_same_rows, values

CLEAN_DOCS = [(n, generate_prose(n, 120)) for n in range(100, 300)]
BENCHMARK_ITEM = generate_prose(1000, 30, vocabulary=10**6)
BAD_DOCS_BY_STAGE = {
    "toxicity": [(n, f"zork {generate_prose(n, 40)} Z0RK") for n in range(300, 330)],
    "exact_dedup": [
        (90, generate_prose(100, 120).replace(" ", "")),
        (400, generate_prose(101, 120)),
    ],
    "jaccard_join": [
        (500, generate_prose(102, 118)),
        (501, generate_prose(103, 120).upper()),
    ],
    "decontamination": [(600, f"{generate_prose(600, 50)} {BENCHMARK_ITEM}")],
}


def write_data_folder(spark, data_dir, docs) -> str:
    toxic_docs = dict(BAD_DOCS_BY_STAGE["toxicity"])
    tables = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in docs],
        "labels": [
            {"doc_id": n, "toxic": int(n in toxic_docs)} for n in range(100, 320)
        ],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }
    for name, rows in tables.items():
        create_small_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, ids_of):
    edge_cases = edge_case_docs()
    expected_drops = BAD_DOCS_BY_STAGE | {
        "exact_dedup": BAD_DOCS_BY_STAGE["exact_dedup"]
        + [edge_cases[n] for n in (0, 1, 4, 8, 9)]
    }
    remaining = (
        CLEAN_DOCS
        + edge_cases
        + [doc for docs in BAD_DOCS_BY_STAGE.values() for doc in docs]
    )
    docs, data_dir = documents(spark, remaining), write_data_folder(spark, tmp_path, [])
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
        for doc in expected_drops[name]:
            remaining.remove(doc)
        assert_same_rows(docs, documents(spark, remaining))
    n_packed = sum(values(pack(spark, docs, data_dir), "length"))
    assert n_packed == sum(len(ids_of(text)) + 1 for _, text in remaining)


@pytest.mark.parametrize("clean", [CLEAN_DOCS, []], ids=["planted", "empty"])
def test_pipeline_packs_only_clean_documents(spark, tmp_path, clean):
    docs = clean and clean + [
        doc for docs in BAD_DOCS_BY_STAGE.values() for doc in docs
    ]
    chunks = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, docs))
    assert set(values(chunks, "doc_id")) == set(dict(clean))
