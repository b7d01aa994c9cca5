"""From raw documents to a training mix: language filter, line dedup, near-duplicate removal, decontamination, mixing.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Every stage except the last preserves the documents table schema. Rows without a ``doc_id`` are dropped, rows are
deduplicated by ``doc_id``, and empty input produces empty output. The language filter drops null and empty texts;
later filter stages pass such texts through unchanged, and they contribute nothing to the mix.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tablewright.llm.decontamination import find_contamination
from tablewright.llm.jaccard_join import jaccard_join
from tablewright.llm.language_id import UNDETERMINED, LanguageIdentifier
from tablewright.llm.line_templates import drop_template_lines
from tablewright.llm.queries import load_benchmark, plan_training_mix
from tablewright.llm.support.documents import join_on_doc_id, deduplicate_documents
from tablewright.llm.tables import DOCUMENTS
from tablewright.session import build_session
from tablewright.sources.scratch import Workspace, materialize_table

METADATA_COLUMNS = ("lang", "source", "n_chars")
# Accept a language if it is about twice as likely as all others combined and its model fits the text.
# Prose takes two to three bits per byte; strings of digits and symbols take five or more.
MIN_LANGUAGE_SCORE = 0.65
MAX_BITS_PER_BYTE = 5.0


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return join_on_doc_id(
        deduplicate_documents(docs, *METADATA_COLUMNS),
        materialize_table(rejected_df.select("doc_id")),
        "left_anti",
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts that match no known language."""
    predictions = LanguageIdentifier.fit(docs).predict(docs)
    is_low_confidence = (col("score") < MIN_LANGUAGE_SCORE) | (
        col("bits_per_byte") >= MAX_BITS_PER_BYTE
    )
    return _exclude_documents(
        docs, predictions.where((col("lang_pred") == UNDETERMINED) | is_low_confidence)
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that match recurring templates, and drop documents left blank as a result."""
    has_dropped_lines = size("dropped_lines") > 0
    return (
        drop_template_lines(docs, other_columns=METADATA_COLUMNS)
        .where(~has_dropped_lines | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(has_dropped_lines, length("text")).otherwise(col("n_chars"))
        )
        .select("doc_id", "text", *METADATA_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    components = jaccard_join(docs, shingle_words=5, similarity=0.8, count_links=False)
    return _exclude_documents(
        docs, components.where(col("component_id") != col("doc_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    contamination = find_contamination(
        docs, load_benchmark(spark, sf_dir), window_words=10
    )
    return _exclude_documents(docs, contamination.where(size("hit_words") > 0))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix segments with their texts; read them in ``slot``, ``slot_offset`` order."""
    return plan_training_mix(docs).with_texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet."""
    docs = DOCUMENTS.load(spark, sf_dir)
    *filter_stages, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.stage(stage(spark, docs, sf_dir))
        return materialize_table(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data_dir).orderBy("slot", "slot_offset").write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
