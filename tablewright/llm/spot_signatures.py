"""Fingerprint documents by their spot signatures (SpotSigs: Theobald, Siddharth and Paepcke, 2008).

Articles and auxiliary verbs are frequent in prose and rare in menus and ads. A spot signature is one such *anchor* word
plus the chain of content words that follows it, so a fingerprint captures a page's prose and ignores its boilerplate.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tablewright.functions.columns import quoted
from tablewright.llm.support.arrays import RaggedArray, positions_in_runs
from tablewright.llm.support.hashing import (
    WHITESPACE,
    hash_rows,
    valid_window_mask,
    encode_utf8,
    hash_words,
)
from tablewright.llm.support.parcels import split_batches_by_size
from tablewright.llm.support.prefixes import meets_jaccard_threshold, prefix_length
from tablewright.llm.support.set_join import cluster_similar_sets

# Articles and common forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = (
    "a an the is are was were be has have had "
    "der die das den dem ein eine ist sind war hat "
    "le la les un une des du est sont "
    "el los las una es son"
).split()
# Other function words in those languages, skipped when building a chain.
STOP_WORDS = (
    "and as at by for from in it not of on or that this to with "
    "auf für im mit nicht sich und von zu "
    "au avec dans de en et par pas pour que qui sur "
    "con del lo no para por se y"
).split()

_SEPARATORS = WHITESPACE + string.punctuation.encode()
_SIGNATURE_DTYPE = ">i8"


@dataclass(frozen=True)
class SpotSignatures:
    """Signature configuration: after each anchor, take every ``distance``-th content word, ``chain_length`` times.

    Text is tokenized on ASCII whitespace and punctuation, and A-Z are lowercased. Chains are truncated at the end of
    the text. In any ``window`` consecutive words without an anchor, the word with the smallest hash (the first on ties)
    is a fallback anchor, so that region's signatures are stable under edits elsewhere. If a text has no anchor and is
    shorter than one window, every word is an anchor, so only null texts and texts without words have no signatures.
    """

    anchors: Sequence[str] = tuple(ANCHORS)
    stop_words: Sequence[str] = tuple(STOP_WORDS)
    chain_length: int = 3
    distance: int = 1
    window: int = 20

    def __post_init__(self):
        if min(self.chain_length, self.distance, self.window) < 1:
            raise ValueError(
                "The chain length, the distance and the window must be at least 1"
            )

    def sets_of(self, texts: RaggedArray) -> RaggedArray:
        """Return the sorted, distinct 64-bit signatures of each text."""
        words = hash_words(texts, _SEPARATORS)
        is_anchor = np.isin(words.values, _hash_words(self.anchors))
        is_content = ~is_anchor & ~np.isin(words.values, _hash_words(self.stop_words))
        is_anchor[_select_fallback_anchors(words, is_anchor, self.window)] = True
        is_anchor |= np.repeat(words.where(is_anchor).sizes == 0, words.sizes)
        anchors = words.where(is_anchor)
        content = words.where(is_content)
        chain_starts = np.cumsum(is_content)[is_anchor]
        ends = np.repeat(content.offsets[1:], anchors.sizes)
        padded_content = np.append(content.values, 0)
        chain = [anchors.values]
        for step in range(1, self.chain_length + 1):
            indices = chain_starts + step * self.distance - 1
            chain.append(padded_content[np.where(indices < ends, indices, -1)])
        return RaggedArray(hash_rows(chain), anchors.offsets).as_sets()


def _select_fallback_anchors(
    words: RaggedArray, is_anchor: np.ndarray, window: int
) -> np.ndarray:
    """Return the index of the minimum hash in each anchor-free window of ``window`` words within a text."""
    starts = np.flatnonzero(valid_window_mask(words, window))
    anchor_counts = np.append(0, np.cumsum(is_anchor))
    starts = starts[anchor_counts[starts + window] == anchor_counts[starts]]
    min_indices = starts
    for step in range(1, window):
        min_indices = np.where(
            words.values[starts + step] < words.values[min_indices],
            starts + step,
            min_indices,
        )
    return min_indices


def _hash_words(words: Sequence[str]) -> np.ndarray:
    return hash_words(encode_utf8(pa.array(words, pa.string())), _SEPARATORS).values


def _encode_hex(sets: RaggedArray) -> pa.Array:
    return pa.array(
        map(
            bytes.hex,
            RaggedArray(
                sets.values.astype(_SIGNATURE_DTYPE), sets.offsets
            ).to_buffers(),
        ),
        pa.string(),
    )


def _pruned_jaccard(
    left: np.ndarray, right: np.ndarray, min_similarity: float = 0.0
) -> float:
    """Return the Jaccard similarity of two sets, or 0 if below ``min_similarity``. Prunes by set size first."""
    min_size, max_size = sorted((len(left), len(right)))
    if max_size == 0:
        return 1.0
    if min_size / max_size < min_similarity:
        return 0.0
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    similarity = overlap / (min_size + max_size - overlap)
    return similarity if similarity >= min_similarity else 0.0


def compare_fingerprints(
    texts: Mapping[str, Column], config: SpotSignatures = SpotSignatures()
) -> Column:
    """Fingerprint several text columns in a single UDF call and compare each with the first.

    Returns a struct with one field per name, holding the text's ``fingerprint`` and ``likeness`` (Jaccard similarity).
    """
    names = list(texts)
    fields = ", ".join(
        f"{quoted(name)}: struct<fingerprint: string, likeness: double>"
        for name in names
    )

    def build_struct(reference: RaggedArray, sets: RaggedArray) -> pa.Array:
        similarities = [
            _pruned_jaccard(reference[idx], sets[idx]) for idx in range(len(sets))
        ]
        return pa.StructArray.from_arrays(
            [_encode_hex(sets), similarities], ["fingerprint", "likeness"]
        )

    @arrow_udf(f"struct<{fields}>")
    def spot_fingerprints(*columns: pa.Array) -> pa.Array:
        chunks = []
        for batch in split_batches_by_size(
            [pa.record_batch(list(columns), names)], *names
        ):
            sets = [config.sets_of(encode_utf8(values)) for values in batch.columns]
            chunks.append(
                pa.StructArray.from_arrays(
                    [build_struct(sets[0], col_sets) for col_sets in sets], names
                )
            )
        return pa.concat_arrays(chunks)

    return spot_fingerprints(*texts.values())


def fingerprint(text: Column, config: SpotSignatures = SpotSignatures()) -> Column:
    """Return a text's distinct signatures as one string, 16 hex digits each. Equal texts have equal fingerprints."""
    return compare_fingerprints({"text": text}, config)["text"]["fingerprint"]


def fingerprint_similarity(
    left: Column, right: Column, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two stored fingerprints, or 0 if it is below ``min_similarity``.

    Pairs are pruned by length before comparison. Two empty fingerprints have similarity 1; null is treated as empty.
    """

    def decode_signatures(hex_string: pa.Scalar) -> np.ndarray:
        return np.frombuffer(bytes.fromhex(hex_string.as_py() or ""), np.int64)

    @arrow_udf("double")
    def fingerprint_likeness(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(
            map(decode_signatures, left_values),
            map(decode_signatures, right_values),
            strict=True,
        )
        return pa.array(
            [_pruned_jaccard(*pair, min_similarity) for pair in pairs], pa.float64()
        )

    return fingerprint_likeness(left, right)


def near_duplicates(
    docs: DataFrame,
    config: SpotSignatures = SpotSignatures(),
    similarity: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking all pairs whose signature sets have a Jaccard similarity of at least ``similarity``.

    Returns ``doc_id``, ``n_signatures``, ``component_id`` (the smallest ID in the connected component) and, if
    ``count_links`` is set, ``n_links``. Documents without signatures are never linked. Input rows are deduplicated by
    ``deduplicate_documents``, and empty input gives an empty result.
    """
    clusters = cluster_similar_sets(
        docs, config.sets_of, link_by_length_partitions, similarity, count_links
    )
    return clusters.withColumnRenamed("set_size", "n_signatures")


def link_by_length_partitions(
    sets: RaggedArray, undecided: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the ``undecided`` pairs of non-empty sets that meet the Jaccard ``threshold``.

    Builds an inverted index over each length partition and the next one. Each set probes only as many of its shortest
    posting lists as the prefix filter requires, then is verified against the candidates that pass the length filter.
    """
    sizes, set_ids = sets.sizes, sets.owners()
    is_match = np.zeros_like(undecided)
    for probe_mask, index_mask in iter_length_partitions(sizes, threshold):
        indexed = np.flatnonzero(index_mask[set_ids])
        indexed = indexed[np.argsort(sets.values[indexed])]
        signatures, postings = sets.values[indexed], set_ids[indexed]
        for probe in np.flatnonzero(probe_mask):
            starts, ends = (
                np.searchsorted(signatures, sets[probe], side)
                for side in ("left", "right")
            )
            prefix = np.argsort(ends - starts)[: prefix_length(sizes[probe], threshold)]
            candidates = np.unique(
                postings[_concat_ranges(starts[prefix], ends[prefix])]
            )
            size_mask = (sizes[candidates] >= sizes[probe]) & meets_jaccard_threshold(
                sizes[probe], sizes[probe] + sizes[candidates], threshold
            )
            candidates = candidates[size_mask & undecided[probe, candidates]]
            if len(candidates):
                overlaps = np.bincount(
                    postings[_concat_ranges(starts, ends)], minlength=len(sets)
                )[candidates]
                is_match[probe, candidates] = meets_jaccard_threshold(
                    overlaps, sizes[probe] + sizes[candidates], threshold
                )
    return is_match


def iter_length_partitions(
    sizes: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield masks for each length partition and for its union with the next. Larger sets cannot meet the threshold."""

    def next_bound(size: int) -> int:
        return size * threshold.denominator // threshold.numerator + 1

    low = int(sizes.min())
    while low <= sizes.max():
        high = next_bound(low)
        yield (low <= sizes) & (sizes < high), (low <= sizes) & (
            sizes < next_bound(high)
        )
        low = high


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.repeat(starts, ends - starts) + positions_in_runs(ends - starts)
