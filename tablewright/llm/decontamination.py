"""Detect benchmark contamination in training documents with a positional inverted index. DataFrame functions only."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tablewright.llm.support.documents import lower_ascii, deduplicate_documents
from tablewright.operators.joins import join_lookup
from tablewright.sources.scratch import Workspace, materialize_table

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

_POSTINGS_SCHEMA = "term bigint, doc_id bigint, position int"
_OCCURRENCE_KEYS = ["phrase_id", "doc_id", "start"]


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _hash_word(word: Column) -> Column:
    """Return the 64-bit hash of the ASCII-lowercased word."""
    return xxhash64(lower_ascii(word))


def extract_terms(text: Column) -> Column:
    """Tokenise text into the array of hashed terms that ``PositionalIndex.search`` expects."""
    return transform(_extract_words(text), _hash_word)


def postings(docs: DataFrame) -> DataFrame:
    """Return one row per word occurrence, with ``term``, ``doc_id`` and a zero-based ``position``.

    Each partition is sorted by term and becomes one index segment. The index is partitioned by document rather than
    by term, so building it needs no shuffle and the posting list of a frequent word is spread across all segments.
    """
    words = docs.select(
        "doc_id", posexplode(_extract_words(col("text"))).alias("position", "word")
    )
    return words.select(
        _hash_word(col("word")).alias("term"), "doc_id", "position"
    ).sortWithinPartitions("term")


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index backed by stored ``postings``, reusable across benchmarks."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> Self:
        """Apply ``deduplicate_documents`` to ``docs`` and write their index to a new Parquet directory."""
        postings(deduplicate_documents(docs)).write.parquet(path, compression="zstd")
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by ``build``."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of ``phrases``, each given as a unique ``phrase_id`` and its ``terms``.

        Each posting of a phrase's rarest term yields a candidate start position. A candidate matches if every other
        term is within ``slop`` words of its expected position, so a slop of 0 finds exact phrases.

        Returns ``phrase_id``, ``doc_id``, the positions ``first_word`` and ``last_word``, and ``is_exact``.
        """
        if slop < 0:
            raise ValueError(f"The slop cannot be negative, but is {slop}")
        with Workspace(phrases.sparkSession) as workspace:
            terms = workspace.stage(self._by_rarity(phrases, workspace))
            rank = col("rank")
            candidates = join_lookup(
                self.postings, terms.where(rank == 1), ["term"]
            ).select(
                "phrase_id", "doc_id", (col("position") - col("offset")).alias("start")
            )
            # The second-rarest term prunes nearly all candidates, so long posting lists are needed for few documents.
            second_rarest = terms.where(rank == least(lit(2), "n_terms"))
            candidates = workspace.stage(
                _intersect_postings(
                    candidates, second_rarest, self.postings, slop
                ).select(*_OCCURRENCE_KEYS)
            )
            candidate_postings = join_lookup(
                self.postings, candidates.select("doc_id").distinct(), ["doc_id"]
            )
            return materialize_table(
                _intersect_postings(candidates, terms, candidate_postings, slop)
                .groupBy(*_OCCURRENCE_KEYS, "n_terms")
                .agg(
                    count("*").alias("n_found"),
                    F.min("position").alias("first_word"),
                    F.max("position").alias("last_word"),
                    bool_and(col("distance") == 0).alias("is_exact"),
                )
                .where(col("n_found") == col("n_terms"))
                .select("phrase_id", "doc_id", "first_word", "last_word", "is_exact")
            )

    def _by_rarity(self, phrases: DataFrame, workspace: Workspace) -> DataFrame:
        """Explode phrases into terms with their ``offset`` and their ``rank`` by corpus frequency (1 is the rarest)."""
        terms = phrases.select(
            "phrase_id",
            size("terms").alias("n_terms"),
            posexplode("terms").alias("offset", "term"),
        )
        term_counts = workspace.stage(
            _lookup_postings(terms, self.postings).groupBy("term").count()
        )
        rarest_first = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        ranked = join_lookup(terms, term_counts, ["term"], "left").withColumn(
            "rank", row_number().over(rarest_first)
        )
        return ranked.drop("count")


def _lookup_postings(terms: DataFrame, all_postings: DataFrame) -> DataFrame:
    return join_lookup(all_postings, terms.select("term").distinct(), ["term"])


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, all_postings: DataFrame, slop: int
) -> DataFrame:
    """Return, per candidate and term, the nearest matching ``position`` and its ``distance`` from the expected one."""
    probes = (
        join_lookup(candidates, terms, ["phrase_id"])
        .withColumn("shift", explode(sequence(lit(-slop), lit(slop))))
        .withColumns(
            {
                "position": col("start") + col("offset") + col("shift"),
                "distance": F.abs("shift"),
            }
        )
    )
    matches = probes.join(
        _lookup_postings(terms, all_postings),
        ["term", "doc_id", "position"],
        "left_semi",
    )
    if slop == 0:
        return matches
    nearest = F.min(struct("distance", "position")).alias("nearest")
    return (
        matches.groupBy(*_OCCURRENCE_KEYS, "n_terms", "offset")
        .agg(nearest)
        .select("*", "nearest.*")
    )


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split items into sliding windows of ``window_words`` terms.

    A shorter item becomes a single window. Identical windows share a ``phrase_id``.
    """
    items = benchmark.select(
        col("item_id").cast("string"), extract_terms(col("text")).alias("all_terms")
    )
    starts = sequence(lit(1), greatest(size("all_terms") - window_words + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("all_terms", start, window_words))
    windows = items.where(size("all_terms") > 0).select(
        "item_id", explode(ngrams).alias("terms")
    )
    return windows.withColumn("phrase_id", xxhash64("terms")).distinct()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """For each document, find the ``benchmark`` items (``item_id``, ``text``) that it shares a passage with.

    A passage is any ``window_words`` consecutive words of an item, or the whole item if it is shorter. Matching ignores
    punctuation and ASCII case. Texts are searched in full, and a null or empty text has no words. Duplicate items
    count once; an item with a null id contributes to ``hit_words`` but not to ``item_ids``. Documents are deduplicated
    with ``deduplicate_documents``. Empty ``docs`` give an empty result, and an empty benchmark flags no documents.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (the word positions covered by any match, ascending) and ``item_ids``
    (distinct, sorted as strings).
    """
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}")
    docs = deduplicate_documents(docs)
    with Workspace(docs.sparkSession) as workspace:
        index = PositionalIndex(workspace.stage(postings(docs)))
        windows = workspace.stage(build_benchmark_windows(benchmark, window_words))
        matches = index.search(
            workspace.stage(windows.select("phrase_id", "terms").distinct()), slop
        )
        doc_lengths = index.postings.groupBy("doc_id").agg(count("*").alias("n_words"))
        hits = (
            matches.select(
                "doc_id", explode(sequence("first_word", "last_word")).alias("position")
            )
            .groupBy("doc_id")
            .agg(sort_array(collect_set("position")).alias("hit_words"))
        )
        matched_items = (
            join_lookup(
                matches.select("phrase_id", "doc_id").distinct(),
                windows.drop("terms"),
                ["phrase_id"],
            )
            .groupBy("doc_id")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        return materialize_table(
            docs.select("doc_id")
            .join(doc_lengths, "doc_id", "left")
            .join(hits, "doc_id", "left")
            .join(matched_items, "doc_id", "left")
            .select(
                "doc_id",
                zeroifnull("n_words").alias("n_words"),
                coalesce("hit_words", array()).alias("hit_words"),
                coalesce("item_ids", array()).alias("item_ids"),
            )
        )
