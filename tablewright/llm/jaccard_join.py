"""Cluster near-duplicate documents by an exact Jaccard similarity join on word shingles, using signature trees."""

from functools import partial

from pyspark.sql import DataFrame

from tablewright.llm.support.hashing import shingle_sets
from tablewright.llm.support.set_join import cluster_similar_sets
from tablewright.llm.support.signature_tree import link_by_signature_tree


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Link every pair of documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Text is split on ASCII whitespace and ASCII-lowercased. A document's set contains the distinct 64-bit hashes of its
    shingles of ``shingle_words`` words; a shorter text is a single shingle. A text that is null or has no words has
    an empty set and matches nothing. Texts are never truncated, and the threshold is inclusive. Documents are
    deduplicated with ``deduplicate_documents``, and an empty input gives an empty result.

    Returns one row per document:
        doc_id, n_shingles,
        component_id: the smallest ``doc_id`` in the document's connected component,
        n_links: the number of other documents it is directly linked to. Omitted if ``count_links`` is false, which
            makes the work for a large cluster of near-duplicates linear instead of quadratic.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")
    build_shingle_sets = partial(shingle_sets, n_words=shingle_words)
    clusters = cluster_similar_sets(
        docs, build_shingle_sets, link_by_signature_tree, similarity, count_links
    )
    return clusters.withColumnRenamed("set_size", "n_shingles")
