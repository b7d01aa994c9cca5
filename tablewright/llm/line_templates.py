"""Drop boilerplate lines by mining their templates with a fixed-depth parse tree (Drain: He et al., 2017).

Each line is routed to a leaf by its token count and leading tokens, then merged into the leaf's most similar template,
with wildcards replacing the tokens that differ. Tokens containing a digit, '@' or '://' are masked as variables up
front. For example, "Posted by Ann on 3 May" and "Posted by Bo on 12 May" both become "Posted by <*> on <#> May".
"""

from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    product,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tablewright.functions.columns import with_columns_once
from tablewright.llm.support.components import connected_components
from tablewright.llm.support.documents import join_on_doc_id, deduplicate_documents
from tablewright.llm.support.parcels import Batches, map_batches, iter_rows
from tablewright.operators.joins import join_lookup
from tablewright.operators.partitioning import choose_shuffle_partitions
from tablewright.sources.scratch import Workspace, materialize_table

WILDCARD, FIELD = "<*>", "<#>"
# Leaves with more distinct lines than this are split into parts that cannot share a template; results are unaffected.
LINES_PER_PART = 4_096

_VARIABLE_TOKEN_PATTERN = r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S+"
_ROWS_PER_BATCH = 10_000
_WILDCARD = -1
# Prevents floating-point error from rounding up the number of tokens that similar lines must share.
_TOLERANCE = 1e-6
_OUTPUT_COLUMNS = "doc_id", "line_no", "template", "n_documents", "first_doc_id"


def _mask_variable_tokens(line: Column) -> Column:
    return regexp_replace(line, _VARIABLE_TOKEN_PATTERN, FIELD)


def _tokenize(line: Column) -> Column:
    return regexp_extract_all(line, lit(r"\S+"), 0)


@dataclass(frozen=True)
class TemplateTree:
    """Drain parse tree settings and template mining logic.

    A line matches a template when the fraction of equal tokens is at least ``similarity``. A template must retain
    ``min_words`` literal words and ``min_characters`` characters excluding wildcards, or it would match unrelated lines.
    A line below either limit is *terse* and is used verbatim as its own template. Since such lines also recur by
    chance, they must appear in at least ``times_chance`` times as many texts as their word frequencies predict.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_words: int = 2
    min_characters: int = 15
    times_chance: float = 10.0

    def leaf(self, tokens: Column) -> Column:
        """Return a line's leaf id: a hash of its token count and masked leading tokens."""
        return xxhash64(
            size(tokens),
            _mask_variable_tokens(
                array_join(F.slice(tokens, 1, self.leading_tokens), " ")
            ),
        )

    def is_terse(self, masked_line: Column) -> Column:
        """Return whether a masked line has too few words or characters to serve as a template for other lines."""
        fixed_tokens = array_remove(split(masked_line, " "), WILDCARD)
        n_words = size(array_remove(fixed_tokens, FIELD))
        n_characters = length(array_join(fixed_tokens, " "))
        return (n_words < self.min_words) | (n_characters < self.min_characters)

    def templates(self, lines: Sequence[str]) -> list[str | None]:
        """Return the template of each masked line in a leaf, or None for a terse line."""
        token_to_id = {}
        encoded_lines = np.array(
            [
                [
                    token_to_id.setdefault(token, len(token_to_id))
                    for token in line.split(" ")
                ]
                for line in lines
            ]
        )
        vocabulary = [*token_to_id, WILDCARD]
        templates, n_templates, assignments = np.empty_like(encoded_lines), 0, []
        # Prefix filter: a match differs in fewer than n_probes positions, so it has one of the line's n_probes rarest tokens.
        n_probes = (
            encoded_lines.shape[1]
            - ceil(self.similarity * encoded_lines.shape[1] - _TOLERANCE)
            + 1
        )
        inverted_index = defaultdict(lambda: array("i"))
        for line in encoded_lines:
            keys = list(enumerate(line.tolist()))
            indexed_keys = sorted(
                (key for key in keys if key in inverted_index),
                key=lambda key: len(inverted_index[key]),
            )
            probes = indexed_keys[: max(0, n_probes - len(keys) + len(indexed_keys))]
            if probes and self._says_enough(
                [vocabulary[token_id] for _, token_id in indexed_keys]
            ):
                candidates = np.unique(
                    np.concatenate([inverted_index[key] for key in probes])
                )
                n_equal = np.count_nonzero(templates[candidates] == line, axis=1)
                best_match = candidates[n_equal.argmax()]
                is_similar = n_equal.max() / len(line) >= self.similarity
                merged = np.where(templates[best_match] == line, line, _WILDCARD)
                if is_similar and self._says_enough(
                    [vocabulary[token_id] for token_id in merged]
                ):
                    templates[best_match] = merged
                    assignments.append(best_match)
                    continue
            for key in keys:
                inverted_index[key].append(n_templates)
            templates[n_templates] = line
            assignments.append(n_templates)
            n_templates += 1
        decoded_templates = [
            [vocabulary[token_id] for token_id in template]
            for template in templates[:n_templates].tolist()
        ]
        template_texts = [
            " ".join(tokens) if self._says_enough(tokens) else None
            for tokens in decoded_templates
        ]
        return [template_texts[template_index] for template_index in assignments]

    def _says_enough(self, tokens: Sequence[str]) -> bool:
        fixed_tokens = [token for token in tokens if token != WILDCARD]
        return (
            len(fixed_tokens) - fixed_tokens.count(FIELD) >= self.min_words
            and len(" ".join(fixed_tokens)) >= self.min_characters
        )


def find_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), min_documents: int = 5
) -> DataFrame:
    """Find the lines whose template occurs in at least ``min_documents`` distinct texts.

    All non-blank lines are counted; terse lines must also recur far more often than by chance (see ``TemplateTree``).
    Returns ``doc_id``, ``line_no`` (zero-based), ``template``, and the template's ``n_documents`` and ``first_doc_id``.
    """
    return _find_template_lines(deduplicate_documents(docs), tree, min_documents)


def _find_template_lines(
    docs: DataFrame, tree: TemplateTree, min_documents: int
) -> DataFrame:
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = docs.withColumn("text_id", xxhash64("text")).select(
        "doc_id", "text_id", exploded_lines
    )
    lines = with_columns_once(lines, {"tokens": _tokenize(col("line"))}).where(
        size("tokens") > 0
    )
    with Workspace(docs.sparkSession) as workspace:
        parsed_columns = {
            "leaf": tree.leaf(col("tokens")),
            "line": array_join("tokens", " "),
            "n_tokens": size("tokens"),
        }
        lines = workspace.stage(lines.withColumns(parsed_columns).drop("tokens"))
        # Most prose lines fall in leaves too small to hold boilerplate, so filter them out early to avoid shuffling them.
        frequent_leaves = (
            lines.groupBy("leaf")
            .count()
            .where(col("count") >= min_documents)
            .select("leaf")
        )
        candidates = workspace.stage(
            join_lookup(lines, workspace.stage(frequent_leaves), ["leaf"])
            .withColumnRenamed("line", "wording")
            .transform(
                with_columns_once, {"line": _mask_variable_tokens(col("wording"))}
            )
            .withColumn("wording", when(tree.is_terse(col("line")), col("wording")))
            .withColumn("line_id", xxhash64("line"))
        )
        distinct_lines = workspace.stage(
            candidates.groupBy("leaf", "n_tokens", "line_id", "line").count()
        )
        line_templates = workspace.stage(
            _mine_templates(distinct_lines, tree, workspace)
        )
        occurrences = candidates.select("doc_id", "text_id", "line_no", "line_id")
        occurrences = workspace.stage(
            join_lookup(occurrences, line_templates.drop("template"), ["line_id"])
        )
        frequent_ids = workspace.stage(
            _filter_by_document_frequency(occurrences, "template_id", min_documents)
        )
        frequent_templates = workspace.stage(
            join_lookup(
                line_templates.drop("line_id"), frequent_ids, ["template_id"]
            ).distinct()
        )
        matches = join_lookup(occurrences, frequent_templates, ["template_id"]).select(
            *_OUTPUT_COLUMNS
        )
        terse_lines = candidates.withColumnRenamed("wording", "template").where(
            col("template").isNotNull()
        )
        frequent_terse = workspace.stage(
            _filter_by_document_frequency(terse_lines, "template", min_documents)
        )
        if not frequent_terse.isEmpty():
            above_chance = workspace.stage(
                _filter_above_chance(
                    frequent_terse, lines, tree.times_chance, workspace
                )
            )
            matches = matches.union(
                join_lookup(terse_lines, above_chance, ["template"]).select(
                    *_OUTPUT_COLUMNS
                )
            )
        return materialize_table(matches)


def _filter_by_document_frequency(
    occurrences: DataFrame, key: str, min_documents: int
) -> DataFrame:
    return (
        occurrences.groupBy(key)
        .agg(
            count_distinct("text_id").alias("n_documents"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .where(col("n_documents") >= min_documents)
    )


def _filter_above_chance(
    templates: DataFrame, lines: DataFrame, min_lift: float, workspace: Workspace
) -> DataFrame:
    """Keep the ``templates`` that appear in at least ``min_lift`` times as many texts as expected by chance.

    The expected count assumes that every line of the template's length draws its words independently from the rest of
    the corpus, ignoring case and punctuation. Duplicate texts count once.
    """

    def explode_words(line: str) -> Column:
        return explode(split(regexp_replace(lower(line), r"\p{Punct}", ""), " ")).alias(
            "word"
        )

    def count_matches(
        df: DataFrame, lookup: DataFrame, key: str, count_column: str
    ) -> DataFrame:
        keys = workspace.stage(lookup.select(key).distinct())
        return workspace.stage(
            join_lookup(df, keys, [key])
            .groupBy(key)
            .agg(count("*").alias(count_column))
        )

    canonical_doc_ids = workspace.stage(
        lines.groupBy("text_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    )
    lines = join_on_doc_id(lines, canonical_doc_ids).select(
        col("line").alias("template"), "n_tokens"
    )
    length_counts = workspace.stage(
        lines.groupBy("n_tokens").agg(count("*").alias("n_lines"))
    )
    n_words = length_counts.agg(F.sum(col("n_tokens") * col("n_lines"))).first()[0]
    template_counts = count_matches(lines, templates, "template", "n_own").withColumn(
        "n_tokens", size(split("template", " "))
    )
    template_words = (
        template_counts.select("*", explode_words("template"))
        .groupBy(*template_counts.columns, "word")
        .count()
    )
    word_counts = count_matches(
        lines.select(explode_words("template")), template_words, "word", "n_uses"
    )
    n_other_words = greatest(n_words - col("n_own") * col("n_tokens"), lit(1))
    word_probability = (col("n_uses") - col("n_own") * col("count")) / n_other_words
    expected_counts = workspace.stage(
        join_lookup(
            join_lookup(template_words, word_counts, ["word"]),
            length_counts,
            ["n_tokens"],
        )
        .groupBy("template")
        .agg(
            (F.max("n_lines") * product(F.pow(word_probability, "count"))).alias(
                "n_expected"
            )
        )
    )
    with_expected = join_lookup(templates, expected_counts, ["template"])
    return with_expected.where(col("n_documents") >= min_lift * col("n_expected")).drop(
        "n_expected"
    )


def _partition_leaves(
    distinct_lines: DataFrame, tree: TemplateTree, workspace: Workspace
) -> DataFrame:
    """Add a ``part`` column that splits large leaves into groups that can be mined separately with the same result.

    A line can only match a template if it is similar to the template's first line. By prefix filtering, two lines that
    must share k tokens still share a token at the same position after each drops its k - 1 most frequent ones. Each
    part is a connected component of the lines linked by the remaining tokens, so its size is unbounded.
    """
    large_leaves = (
        distinct_lines.groupBy("leaf").count().where(col("count") > LINES_PER_PART)
    )
    large_leaves = workspace.stage(
        large_leaves.select("leaf", lit(True).alias("is_crowded"))
    )
    if large_leaves.isEmpty():
        return distinct_lines.withColumn("part", lit(0))
    lines = join_lookup(distinct_lines, large_leaves, ["leaf"], "left")
    tokens = lines.where("is_crowded").select(
        "*", posexplode(split("line", " ")).alias("position", "token")
    )
    tokens = tokens.select(
        "line_id", "n_tokens", xxhash64("leaf", "position", "token").alias("key")
    )
    shared_keys = workspace.stage(tokens.groupBy("key").count().where(col("count") > 1))
    prefix_length = (
        size("keys")
        - F.ceil(tree.similarity * col("n_tokens") - _TOLERANCE).cast("int")
        + 1
    )
    prefix_keys = workspace.stage(
        join_lookup(tokens, shared_keys, ["key"])
        .groupBy("line_id", "n_tokens")
        .agg(sort_array(collect_list(struct("count", "key"))).alias("keys"))
        .select(
            "line_id",
            explode(F.slice("keys.key", 1, greatest(prefix_length, lit(0)))).alias(
                "key"
            ),
        )
    )
    first_line_per_key = workspace.stage(
        prefix_keys.groupBy("key").agg(F.min("line_id").alias("first_line_id"))
    )
    roots = connected_components(
        join_lookup(prefix_keys, first_line_per_key, ["key"]).drop("key"), workspace
    )
    part = when(col("is_crowded"), coalesce("root", "line_id")).otherwise(0)
    return join_lookup(
        lines, roots.toDF("line_id", "root"), ["line_id"], "left"
    ).withColumn("part", part)


def _mine_templates(
    distinct_lines: DataFrame, tree: TemplateTree, workspace: Workspace
) -> DataFrame:
    """Map each ``line_id`` to its template. Each leaf's lines are sorted by frequency, so input order is irrelevant."""

    def assign_templates(batches: Batches) -> Iterator[tuple[int, str]]:
        for _, rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            _, _, line_ids, lines = zip(*rows, strict=True)
            yield from (
                pair
                for pair in zip(line_ids, tree.templates(lines), strict=True)
                if pair[1]
            )

    def mine_partition(batches: Batches) -> Batches:
        for rows in batched(assign_templates(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(values) for values in zip(*rows, strict=True)],
                ["line_id", "template"],
            )

    return (
        _partition_leaves(distinct_lines, tree, workspace)
        .repartition(
            choose_shuffle_partitions(
                distinct_lines.sparkSession, distinct_lines.count(), 50_000
            ),
            "leaf",
            "part",
        )
        .sortWithinPartitions("leaf", "part", desc("count"), "line_id")
        .select("leaf", "part", "line_id", "line")
        .transform(map_batches, mine_partition, "line_id bigint, template string")
        .withColumn("template_id", xxhash64("template"))
    )


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    min_documents: int = 5,
    keep_first: bool = True,
    other_columns: Sequence[str] = (),
) -> DataFrame:
    """Remove the lines found by ``find_template_lines``; ``keep_first`` retains them in each template's first document.

    Texts are split on newlines, and retained lines, including blank ones, are unchanged. Duplicate texts count once
    towards ``min_documents``, so duplication alone does not make a line boilerplate. A null text stays null, and a text
    that loses all its lines becomes empty. Rows are deduplicated with ``deduplicate_documents``, and empty input gives
    an empty result.

    Returns ``doc_id``, the remaining ``text``, the ``other_columns``, ``n_lines`` and ``dropped_lines`` (the removed
    line numbers).
    """
    docs = deduplicate_documents(docs, *other_columns)
    matches = _find_template_lines(docs, tree, min_documents)
    if keep_first:
        matches = matches.where(col("doc_id") != col("first_doc_id"))
    dropped_lines = matches.groupBy("doc_id").agg(
        sort_array(collect_list("line_no")).alias("dropped_lines")
    )
    retained_line_numbers = array_except(
        sequence(lit(0), size("lines") - 1), "dropped_lines"
    )
    cleaned_text = array_join(
        transform(retained_line_numbers, lambda line_no: get("lines", line_no)), "\n"
    )
    return with_columns_once(
        join_on_doc_id(docs, dropped_lines, "left"), {"lines": split("text", "\n")}
    ).select(
        "doc_id",
        coalesce(cleaned_text, "text").alias("text"),
        *other_columns,
        zeroifnull(array_size("lines")).cast("bigint").alias("n_lines"),
        coalesce("dropped_lines", F.array()).alias("dropped_lines"),
    )
