import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import language_id
from tablewright.llm.language_id import (
    ContextTree,
    LanguageIdentifier,
    extract_byte_ngrams,
    compute_code_lengths,
)
from tablewright.llm.queries import predicted_languages
from tablewright.llm.support.hashing import encode_utf8
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_corpus,
    make_random_text,
)

# Alphabets of the synthetic test languages.
LANGUAGE_ALPHABETS = {"aa": "abcde", "bb": "cdefg", "cc": "äöüab"}


def steps(text, order):
    content = b"\n" * order + text.encode()
    return [
        (content[end - order : end], content[end]) for end in range(order, len(content))
    ]


def reference_code_length(training_texts, text, order):
    """Return the PPM code length of the text in bits, escaping to shorter contexts with byte exclusion."""
    successors, bits = defaultdict(Counter), 0.0
    for context, byte in (
        ngram
        for training_text in training_texts
        for ngram in steps(training_text, order)
    ):
        for start in range(order + 1):
            successors[context[start:]][byte] += 1
    for context, byte in steps(text, order):
        excluded = set()
        for counts in (successors[context[start:]] for start in range(order + 1)):
            if counts:
                total = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                bits += math.log2(total / (counts[byte] or len(counts)))
                excluded |= set(counts)
            if byte in counts:
                break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_ppm_coder(order):
    training_texts = [make_random_text(seed, 100, "abcé") for seed in range(3)]
    texts = [make_random_text(9, 50, "abcé"), "zebra 🙂", "", training_texts[0]]
    ngrams = extract_byte_ngrams(encode_utf8(pa.array(training_texts)), order).values
    tree = ContextTree.from_counts(ngrams, np.ones_like(ngrams), order)
    [actual] = compute_code_lengths([tree], encode_utf8(pa.array(texts)))
    assert actual == pytest.approx(
        [reference_code_length(training_texts, text, order) for text in texts]
    )
    all_continuations = ngrams[20] % 256**order + np.arange(256) * 256**order
    assert np.exp2(-tree.code_lengths(all_continuations)).sum() == pytest.approx(1)


def test_saved_model_classifies_unseen_and_edge_case_texts(spark, tiny_tasks, tmp_path):
    languages = [*LANGUAGE_ALPHABETS, None]
    training_texts = {
        doc_id: make_random_text(
            doc_id, 80, LANGUAGE_ALPHABETS.get(languages[doc_id % 4], "xyz")
        )
        for doc_id in range(40)
    }
    fitted = LanguageIdentifier.fit(
        documents(spark, training_texts, lambda doc_id: languages[doc_id % 4]),
        training_bytes=6_000,
    )
    fitted.save(spark, str(tmp_path))
    model = LanguageIdentifier.load(spark, str(tmp_path))
    mixed_language_text = f"{make_random_text(1, 2_000, LANGUAGE_ALPHABETS['aa'])} {make_random_text(1, 9_000, LANGUAGE_ALPHABETS['bb'])}"
    expected = {
        make_random_text(77, 20, alphabet): lang
        for lang, alphabet in LANGUAGE_ALPHABETS.items()
    } | {mixed_language_text: "bb"}
    texts = make_corpus(expected)
    for doc_id, row in collect_by_doc_id(
        model.predict(documents(spark, texts, lambda doc_id: "aa"))
    ).items():
        if any(character.isalpha() for character in texts[doc_id] or ""):
            assert (
                row.lang_pred
                == expected.get(texts[doc_id], row.lang_pred)
                in LANGUAGE_ALPHABETS
                and 1 / 3 <= row.score <= 1
            )
        else:
            assert row[1:] == ("und", 0, None)
    assert model.predict(documents(spark, {})).collect() == []


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, {1: "same text", 2: "same text"}, {1: "zz", 2: "aa"}.get)
    assert {
        row[1:3] for row in LanguageIdentifier.fit(docs).predict(docs).collect()
    } == {("aa", 0.5)}


def test_predicts_undetermined_without_training_labels(spark):
    model = LanguageIdentifier.fit(documents(spark, {}))
    assert model.predict(documents(spark, {1: "text"})).collect() == [
        (1, "und", 0, None)
    ]


def test_rejects_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="2 different"):
        LanguageIdentifier.fit(documents(spark, {1: "a", 2: "b"}, str))


def test_query_is_accurate_on_held_out_documents(spark, data_dir, database):
    languages = dict(
        database.sql(
            "SELECT doc_id, IF(text IS NULL, NULL, lang) FROM documents"
        ).fetchall()
    )
    actual = collect_by_doc_id(predicted_languages(spark, data_dir))
    assert all(
        actual[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in languages
    )
    is_correct = [
        row.lang_pred == languages[doc_id]
        for doc_id, row in actual.items()
        if row.held_out and languages[doc_id]
    ]
    assert np.mean(is_correct) > 0.95
