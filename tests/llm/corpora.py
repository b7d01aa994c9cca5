"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "one",
    "ÉTÉ été\u00a0à\u2003côté",
    "🙂 \x00 你好",
    "12 + 34",
    "a" * 3_000,
]
# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "size",
    "rank",
    "line",
    "term",
    "position",
    "block",
    "digest",
    "shard",
    "component_id",
    "words",
)


def make_random_text(seed, n_words, alphabet="abcdefgh"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = make_random_text(rng.random(), 1, "xyz")
    return " ".join(tokens)


def make_corpus(texts):
    """Key the given and edge-case texts by shuffled, non-contiguous IDs, some negative and some beyond 32 bits."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    return dict(
        zip(
            (
                n**5 * 1_000
                for n in random.Random(1).sample(range(-5, 2 * len(texts)), len(texts))
            ),
            texts,
        )
    )


def documents(spark, texts, lang=lambda doc_id: None, source=lambda doc_id: None):
    """Build a documents DataFrame, adding a duplicate row, a conflicting row for one ID, a null ID and extra columns."""
    rows = [
        (doc_id, text, lang(doc_id), source(doc_id), len(text) if text else None)
        for doc_id, text in texts.items()
    ]
    if rows:
        rows += [
            rows[0],
            (rows[0][0], None, None, None, None),
            (None, rows[0][1], "xx", "nowhere", 1),
        ]
    df = make_df(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def words(text, pattern="[^ \t-\r]+"):
    return re.findall(
        pattern,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )


def brute_force_components(sets, threshold):
    """Link all pairs that meet the Jaccard threshold and return each ID's set size, smallest connected ID and degree."""
    adjacency = {doc_id: set() for doc_id in sets}
    for left, right in combinations(sets, 2):
        if sets[left] and len(sets[left] & sets[right]) >= Fraction(
            str(threshold)
        ) * len(sets[left] | sets[right]):
            adjacency[left].add(right)
            adjacency[right].add(left)
    component_ids = {}
    for root in sorted(sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += adjacency[doc_id]
    return {
        doc_id: (len(sets[doc_id]), component_ids[doc_id], len(adjacency[doc_id]))
        for doc_id in sets
    }
