"""Check that results are unchanged when tasks fail midway and their retries read documents in a different order."""

import pytest

from tablewright.llm.jaccard_join import jaccard_join
from tablewright.llm.katz import KatzModel
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.support import documents, parcels
from tests.llm.corpora import apply_random_edits, make_random_text
from tests.support import make_df, collect_rows
from tests.test_task_failures import inject_task_failures


def language_model(docs):
    return KatzModel.fit(docs).score(docs)


@pytest.mark.parametrize("operator", [jaccard_join, language_model, remove_repeats])
def test_results_are_deterministic_under_task_retries(spark, monkeypatch, operator):
    monkeypatch.setattr(parcels, "BYTES_PER_BLOCK", 2_000)
    monkeypatch.setattr(documents, "FEW_DOCUMENTS", 0)
    texts = [
        apply_random_edits(make_random_text(seed % 8, 100, "abc"), seed, seed % 3)
        for seed in range(30)
    ]
    docs = make_df(
        spark, enumerate(texts), "doc_id bigint, text string", n_partitions=2
    )
    assert collect_rows(operator(inject_task_failures(docs))) == collect_rows(
        operator(docs)
    )
