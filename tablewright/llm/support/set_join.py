"""Distributed exact Jaccard self-join. This module generates candidates, and a *matcher* compares them.

1. ``prefixes`` counts all tokens and finds the anchors (blocking keys) under which each set may have a match.
2. Identical sets are collapsed into one equivalence class, regardless of the number of copies.
3. ``tiles`` groups the classes by anchor and passes them to the matcher.
4. ``components`` merges the local roots reported by the tiles into connected components.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, size, zeroifnull

from tablewright.llm.support import tiles
from tablewright.llm.support.components import connected_components
from tablewright.llm.support.documents import deduplicate_documents
from tablewright.llm.support.prefixes import SetBuilder, build_set_profiles
from tablewright.operators.joins import join_lookup
from tablewright.sources.scratch import Workspace, materialize_table


def cluster_similar_sets(
    docs: DataFrame,
    build_sets: SetBuilder,
    matcher: tiles.Matcher,
    similarity: float,
    count_links: bool,
) -> DataFrame:
    """Return ``doc_id``, ``set_size``, ``component_id`` and, with ``count_links``, ``n_links`` for every document.

    Documents are linked when the Jaccard similarity of their sets is at least ``similarity``; empty sets never are.
    ``count_links`` does not affect the components, but requires comparing all near-duplicates pairwise.
    """
    if not 0 < similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {similarity}"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    docs = deduplicate_documents(docs)
    with Workspace(docs.sparkSession) as workspace:

        def find_roots(edges: DataFrame) -> DataFrame:
            return connected_components(edges.drop("n_links"), workspace).toDF(
                "class_id", "root"
            )

        profiles = build_set_profiles(docs, build_sets, threshold, workspace)
        classes = workspace.stage(
            profiles.where(size("anchors") > 0)
            .groupBy("digest", "set_size", "anchors")
            .agg(F.min("doc_id").alias("class_id"), count("*").alias("n_copies"))
        )
        buckets = tiles.build_anchor_buckets(classes, workspace)
        find_links = partial(
            tiles.link_in_tiles, docs, build_sets, matcher, threshold, workspace
        )
        links = find_links(
            tiles.plan_all_tiles(buckets)
            if count_links
            else tiles.plan_adjacent_tiles(buckets)
        )
        roots = find_roots(links)
        if not count_links:
            roots = find_roots(
                roots.union(
                    find_links(
                        tiles.plan_residual_tiles(buckets, roots, workspace)
                    ).drop("n_links")
                )
            )
        result = _join_results_to_documents(
            profiles, workspace.stage(_aggregate_class_results(classes, links, roots))
        )
        return materialize_table(result if count_links else result.drop("n_links"))


def _aggregate_class_results(
    classes: DataFrame, links: DataFrame, roots: DataFrame
) -> DataFrame:
    return (
        classes.join(
            links.groupBy("class_id").agg(F.sum("n_links").alias("n_links")),
            "class_id",
            "left",
        )
        .join(roots, "class_id", "left")
        .select(
            "digest",
            coalesce("root", "class_id").alias("component_id"),
            (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
        )
    )


def _join_results_to_documents(
    profiles: DataFrame, class_results: DataFrame
) -> DataFrame:
    return join_lookup(
        profiles.drop("anchors"), class_results, ["digest"], "left"
    ).select(
        "doc_id",
        "set_size",
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )
