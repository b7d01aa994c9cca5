"""Queries that run the corpus operators with production parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_join, col, crc32, lit, sha2, size

from tablewright.llm.decontamination import find_contamination
from tablewright.llm.jaccard_join import jaccard_join
from tablewright.llm.katz import KatzModel
from tablewright.llm.language_id import LanguageIdentifier
from tablewright.llm.line_templates import drop_template_lines
from tablewright.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.tables import BENCHMARK, DOCUMENTS


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC32 of its id."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items, whose ids may be stored as numbers or strings."""
    return BENCHMARK.read(spark, BENCHMARK.path_in(data_dir))


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus word count, with round-robin source weights 3, 1, 2 and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, [3, 1, 2]), volume=1.5, max_epochs=2
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    return jaccard_join(
        DOCUMENTS.load(spark, data_dir), shingle_words=3, similarity=0.9
    )


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``plan_training_mix`` samples from each document, along with its source's target."""
    word_counts = plan_training_mix(DOCUMENTS.load(spark, data_dir)).words_taken()
    return word_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in at least five distinct texts, except in the template's first document."""
    return drop_template_lines(DOCUMENTS.load(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Katz bigram model trained on 90% of them, along with a smoothed unigram baseline."""
    docs = DOCUMENTS.load(spark, data_dir)
    is_held_out = _in_fold(0, n_folds=10)
    model = KatzModel.fit(docs.where(~is_held_out), order=2)
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.counts.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, with a quarter of them held out from training."""
    docs = DOCUMENTS.load(spark, data_dir)
    is_held_out = _in_fold(2, n_folds=4)
    predictions = LanguageIdentifier.fit(docs.where(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the benchmark items matched."""
    contamination = find_contamination(
        DOCUMENTS.load(spark, data_dir),
        load_benchmark(spark, data_dir),
        window_words=10,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document, and summarise each document's removed and retained text."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(DOCUMENTS.load(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
