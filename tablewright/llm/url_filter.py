"""Allow or block URLs using rules, falling back to logistic regression on hashed character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from tablewright.functions.columns import column, require_columns
from tablewright.llm.support.documents import lower_ascii
from tablewright.operators.partitioning import choose_shuffle_partitions
from tablewright.operators.sampling import hash_sample
from tablewright.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first '://' up to '/', '?' or '#'; empty if there is no '://'."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to '?' or '#'; empty if there is no '://'."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is '{ALLOW}' or '{BLOCK}', not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """Host and path together, as in 'example.net/en/'."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        when(rule.fits(host, path), lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast("array<string>"))


@dataclass(frozen=True)
class UrlFeatures:
    """Hashed, L2-normalized character n-gram features of the host and path, each prefixed with its URL component."""

    gram_lengths: Sequence[int] = (3, 4, 5)
    n_features: int = 2**16

    def add_to(self, urls: DataFrame) -> DataFrame:
        """Add a ``features`` column to a DataFrame with ``host`` and ``path`` columns."""
        ngrams = [
            self._grams(component, length)
            for component in ("host", "path")
            for length in self.gram_lengths
        ]
        hashing_tf = HashingTF(
            inputCol="grams",
            outputCol="hashed",
            numFeatures=self.n_features,
            binary=True,
        )
        hashed = hashing_tf.transform(urls.withColumn("grams", concat(*ngrams)))
        return (
            Normalizer(inputCol="hashed", outputCol="features")
            .transform(hashed)
            .drop("grams", "hashed")
        )

    @staticmethod
    def _grams(component: str, length: int) -> Column:
        # A regex lookahead extracts overlapping n-grams in one pass, regardless of URL length.
        padded = concat(lit("^"), lower_ascii(col(component)), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return transform(ngrams, lambda ngram: concat(lit(f"{component}:"), ngram))


@dataclass(frozen=True)
class UrlFilter:
    """A fitted URL classifier. With no training rows, ``model`` is None and only rules can block a URL."""

    features: UrlFeatures
    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        features: UrlFeatures = UrlFeatures(),
        penalty: float = 1e-4,
        max_urls: int = 100_000,
    ) -> Self:
        """Train on the ``url`` column and the boolean ``blocked`` label, with an L2 ``penalty``.

        Rows with a null in either column are dropped and the rest are deduplicated. If more than ``max_urls`` rows
        remain, a deterministic sample of that size is used.
        """
        require_columns(labelled, ["url", "blocked"])
        rows = labelled.select(
            "url", col("blocked").cast("boolean").cast("double").alias("label")
        ).dropna()
        rows = checkpoint(rows.distinct().withColumn("key", xxhash64("url", "label")))
        n_rows = rows.count()
        if n_rows == 0:
            return cls(features, None)
        sample = hash_sample(rows, "key", max_urls, n_rows)
        sample = sample.repartition(
            choose_shuffle_partitions(labelled.sparkSession, min(n_rows, max_urls))
        )
        train_df = features.add_to(sample.select("label", *_split_url(col("url"))))
        return cls(
            features,
            LogisticRegression(regParam=penalty, standardization=False).fit(train_df),
        )

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[UrlRule] = (),
        threshold: float = 0.5,
        key: str = "page_id",
    ) -> DataFrame:
        """Classify the ``url`` of every row. Duplicate rows are preserved and other input columns are dropped.

        The longest matching rule takes precedence, with ties going to block rules. If no rule matches, the URL is
        blocked when the model's probability exceeds ``threshold``. A URL that is null or has no '://' gets an empty
        host and path.

        Returns ``key``, ``host``, ``path``, ``rule`` (null if none matches), ``verdict`` and ``block_probability``.
        """
        require_columns(pages, [key, "url"])
        urls = pages.select(column(key).alias("key"), *_split_url(col("url")))
        probability = lit(0.0)
        if self.model:
            urls = self.model.transform(self.features.add_to(urls))
            probability = vector_to_array("probability")[1]
        matched_rule = _match_longest_rule(rules, col("host"), col("path"))
        return urls.select(
            col("key").alias(key),
            "host",
            "path",
            matched_rule[0].alias("rule"),
            coalesce(
                matched_rule[1], when(probability > threshold, BLOCK).otherwise(ALLOW)
            ).alias("verdict"),
            probability.alias("block_probability"),
        )


def _split_url(url: Column) -> list[Column]:
    return [extract_host(url).alias("host"), extract_path(url).alias("path")]
