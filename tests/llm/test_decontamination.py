import pytest
from pyspark.sql.functions import col, lit

from tablewright.llm import sql
from tablewright.llm.decontamination import (
    PositionalIndex,
    find_contamination,
    postings,
    extract_terms,
)
from tablewright.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_corpus,
    make_random_text,
    words,
)
from tests.support import assert_matches_sql, make_df, physical_plan, collect_rows

WORD_PATTERN = "[^\x00-/:-`{-\x7f]+"
ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items):
    doc_tokens = words(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_tokens = words(item_text, WORD_PATTERN)
        for ngram in (
            item_tokens[start : start + 10]
            for start in range(max(len(item_tokens) - 9, bool(item_tokens)))
        ):
            for start in range(len(doc_tokens)):
                if doc_tokens[start : start + len(ngram)] == ngram:
                    matched_positions |= set(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
    return (
        len(doc_tokens),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in matched_item_ids - {None}),
    )


def test_finds_every_benchmark_ngram_occurrence(spark, tiny_tasks):
    # The benchmark items are synthetic.
    question = make_random_text(1, 14)
    tokens = make_random_text(1, 14).split()
    items = [
        (10, question),
        (9, f"{question} more"),
        (9, question),
        (2, "ÉTÉ"),
        (3, "ha " * 12),
        (4, "12, 34"),
    ]
    items += [(None, "no id"), (5, None), (6, "?!"), (7, "never seen anywhere")]
    texts = make_corpus(
        [
            *[f"{make_random_text(2, 5)} {question}"] * 25,
            ", ".join(tokens[2:12]).upper(),
            " ".join(tokens[:9]),
            " ".join([*tokens[:6], "extra", *tokens[6:]]),
            f"{make_random_text(3, 4_000)} {question} and {question}",
            "ha " * 9 + "ho " + "ha " * 11,
            "has no id",
        ]
    )
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA).withColumn("terms", lit(1))
    results = collect_by_doc_id(
        find_contamination(documents(spark, texts), benchmark_df)
    )
    assert {doc_id: row[1:] for doc_id, row in results.items()} == {
        doc_id: brute_force_contamination(text, items) for doc_id, text in texts.items()
    }


def test_persisted_index_supports_phrase_search_with_slop(spark, tmp_path):
    texts = {
        1: "the quick fox jumps",
        2: "the quick red fox jumps",
        3: "the quick, old, red, sly fox",
        4: "the fox",
    }
    PositionalIndex.build(documents(spark, texts), str(tmp_path / "index"))
    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    phrases_df = spark.range(1).select(
        col("id").alias("phrase_id"), extract_terms(lit("The Quick Fox")).alias("terms")
    )
    assert collect_rows(index.search(phrases_df, slop=1), "doc_id") == [
        (0, 1, 0, 2, True),
        (0, 2, 0, 3, False),
    ]
    with pytest.raises(ValueError, match="slop"):
        index.search(phrases_df, slop=-1)


@pytest.mark.parametrize(
    ("texts", "items"),
    [({}, [(1, "a b")]), ({1: "a b"}, [])],
    ids=["documents", "items"],
)
def test_empty_input_yields_no_matches(spark, texts, items):
    result_df = find_contamination(
        documents(spark, texts), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert result_df.collect() == [(doc_id, 2, [], []) for doc_id in texts]


def test_postings_plan_has_no_shuffle_or_python_udf(spark, data_dir):
    plan = physical_plan(postings(spark.read.parquet(f"{data_dir}/documents.parquet")))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_benchmark_overlap_matches_reference_sql(spark, data_dir, database):
    assert_matches_sql(
        benchmark_overlap(spark, data_dir), database, sql.BENCHMARK_OVERLAP
    )
