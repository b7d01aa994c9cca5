"""Prefix filtering (Chaudhuri et al., 2006): similar sets share a token in their prefixes of rarest tokens.

A token's *anchor* is the first document that contains it, so similar sets also share an anchor. Most sets have no
anchors, because their rarest tokens occur in no other set.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.support.arrays import Columns, RaggedArray
from tablewright.llm.support.hashing import mix64
from tablewright.llm.support.parcels import (
    Batches,
    decode_text_block,
    build_text_blocks,
)
from tablewright.llm.support.sharded import (
    BlockTable,
    ShardLayout,
    LookupRequest,
    ShardedTable,
)
from tablewright.sources.scratch import Workspace

_BYTES_PER_TOKEN = 6
_SPARE_KEY_BITS = 6
_PROFILE_SCHEMA = "doc_id bigint, set_size bigint, digest binary, anchors array<bigint>"

# Maps each text to its sorted, distinct 64-bit tokens.
SetBuilder = Callable[[RaggedArray], RaggedArray]
Counts = np.ndarray | int


def meets_jaccard_threshold(
    overlap: Counts, size_sum: Counts, threshold: Fraction
) -> np.ndarray | bool:
    """Check in integer arithmetic whether sets with the given overlap and total size meet the Jaccard threshold."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= threshold.numerator * size_sum
    )


def prefix_length(size: Counts, threshold: Fraction) -> Counts:
    """Return the prefix length that guarantees every similar set contains at least one of the prefix's tokens."""
    return (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def build_set_profiles(
    docs: DataFrame, build_sets: SetBuilder, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return each document's set size, 128-bit set digest and the anchors of its rarest tokens."""
    with Workspace(docs.sparkSession) as temp_workspace:
        blocks = BlockTable.measured(temp_workspace.stage(build_text_blocks(docs)))
        n_tokens = blocks.size // _BYTES_PER_TOKEN
        # Tokens are counted by truncated hash. Collisions only inflate counts and cause no false negatives.
        key_mask = (1 << n_tokens.bit_length() + _SPARE_KEY_BITS) - 1

        def get_entries(block: Columns) -> Columns:
            doc_ids, texts = decode_text_block(block)
            sets = build_sets(texts)
            return [
                sets.values & key_mask,
                np.ones_like(sets.values),
                np.repeat(doc_ids, sets.sizes),
            ]

        def profile_block(
            _: int, block: Columns, lookup_values: Sequence[Columns]
        ) -> Batches:
            doc_ids, texts = decode_text_block(block)
            sets = build_sets(texts)
            anchors = _get_prefix_anchors(sets, *lookup_values[0], threshold)
            digests = np.column_stack(
                [sets.sums(), RaggedArray(mix64(sets.values), sets.offsets).sums()]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "set_size": sets.sizes,
                    "digest": [digest.tobytes() for digest in digests],
                    "anchors": pa.ListArray.from_arrays(
                        anchors.offsets, anchors.values
                    ),
                }
            )

        layout = ShardLayout.sized_for(
            docs.sparkSession, n_tokens, 1, [np.add, np.minimum]
        )
        shared_tokens = temp_workspace.stage(
            layout.combine(
                blocks.contributions(layout, get_entries), _drop_singleton_tokens
            )
        )
        lookup = LookupRequest(
            ShardedTable(layout, shared_tokens, n_values=2),
            lambda block: get_entries(block)[:1],
        )
        return workspace.stage(
            blocks.with_values([lookup], profile_block, _PROFILE_SCHEMA)
        )


def _drop_singleton_tokens(entries: Columns) -> Columns:
    _, counts, _ = entries
    return [values[counts > 1] for values in entries]


def _get_prefix_anchors(
    sets: RaggedArray, counts: np.ndarray, anchors: np.ndarray, threshold: Fraction
) -> RaggedArray:
    """Return the distinct anchors in each set's prefix, with tokens ordered by count and then by anchor."""
    shared = RaggedArray(np.arange(len(counts)), sets.offsets).where(counts > 0)
    n_shared_in_prefix = prefix_length(sets.sizes, threshold) - (
        sets.sizes - shared.sizes
    )
    shared = shared.where(np.repeat(n_shared_in_prefix > 0, shared.sizes))
    set_indices = shared.owners()
    rarest_first = shared.values[
        np.lexsort((anchors[shared.values], counts[shared.values], set_indices))
    ]
    return (
        RaggedArray(anchors[rarest_first], shared.offsets)
        .where(shared.places() < n_shared_in_prefix[set_indices])
        .as_sets()
    )
