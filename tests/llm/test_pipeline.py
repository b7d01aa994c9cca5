import pytest

import corpus_pipeline
from tablewright.llm.tables import DOCUMENTS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    make_random_text,
)
from tests.support import make_df

# A synthetic benchmark question.
QUESTION = make_random_text(500, 15)
FOOTER = "dada abba cafe face bead deaf"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_df(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        str(path / "benchmark.parquet")
    )
    return path


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, folder):
    clean_texts = {doc_id: make_random_text(doc_id, 200) for doc_id in range(20)}
    dirty_texts = {
        20: clean_texts[1],
        21: apply_random_edits(clean_texts[2], 0, 1),
        22: f"{make_random_text(22, 99)} {QUESTION}",
        23: "12",
        24: "Жук " * 30,
    }
    texts = (
        {doc_id: f"{text}\n{FOOTER}" for doc_id, text in clean_texts.items()}
        | dirty_texts
        | {25: FOOTER, 26: None}
    )
    docs = documents(
        spark,
        texts,
        lambda doc_id: "aa" if doc_id in clean_texts else None,
        lambda doc_id: "only",
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    first_epoch = {}
    for piece in (
        corpus_pipeline.run(spark, str(folder))
        .where("epoch = 0")
        .orderBy("first_word")
        .collect()
    ):
        first_epoch[piece.doc_id] = first_epoch.get(piece.doc_id, "") + piece.text
    assert first_epoch == clean_texts | {0: texts[0]}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_handles_edge_cases_and_preserves_schema(
    spark, folder, name, stage
):
    texts = dict(enumerate([make_random_text(0, 50), *EDGE_CASE_TEXTS]))
    result_df = stage(spark, documents(spark, texts, lambda doc_id: "aa"), str(folder))
    dropped = {
        "language_id": [None, "", EDGE_CASE_TEXTS[2], "12 + 34"],
        "near_duplicates": ["one"],
    }.get(name, [])
    assert result_df.schema.toNullable() == DOCUMENTS.schema
    actual = {doc_id: row.text for doc_id, row in collect_by_doc_id(result_df).items()}
    assert actual == {
        doc_id: text for doc_id, text in texts.items() if text not in dropped
    }


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    documents(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
