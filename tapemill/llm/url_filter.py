"""Allow or block URLs using explicit rules, falling back to logistic regression on hashed character n-grams.

Classification is a single projection with the weights inlined as a literal, so there is no shuffle and no host skew.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    lit,
    pmod,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
)

from tapemill.functions.numbers import array_literal
from tapemill.llm.columns import lower_ascii, extract_matches, with_struct_fields
from tapemill.session import materialize

NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching the ``path`` prefix on a lowercase ``host`` and all of its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model. The log odds of blocking are the intercept plus each n-gram's hash bucket weight."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = array_literal(self.weights, "double")

        def add_weight(acc: Column, ngram: Column) -> Column:
            # Matches the bucket index that HashingTF assigns to a long.
            return acc + weights[pmod(F.hash(ngram), lit(len(self.weights)))]

        return 1 / (
            1
            + exp(-aggregate(_hash_ngrams(host, path), lit(self.intercept), add_weight))
        )


def _extract_host(url: Column) -> Column:
    return lower_ascii(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def _extract_path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Hash the distinct character n-grams of the host and path. The same n-gram hashes differently in each part."""

    def hash_part(part: Column, namespace: str) -> Column:
        padded = concat(lit("^"), part, lit("$"))
        ngrams = concat(
            *(
                extract_matches(padded, rf"(?s)(?=(.{{{size}}})).", 1)
                for size in NGRAM_SIZES
            )
        )
        return transform(ngrams, lambda ngram: xxhash64(lit(namespace), ngram))

    return array_union(hash_part(host, "host"), hash_part(lower_ascii(path), "path"))


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = 100_000,
    num_buckets: int = 2**16,
    regularization: float = 0.003,
) -> UrlModel:
    """Train a model on the ``url`` and ``blocked`` columns.

    Rows with nulls are dropped and the rest are deduplicated. If more than ``max_examples`` remain, those with the
    lowest URL hashes are used. With no training examples, the model allows every URL.
    """
    examples = (
        labelled_df.select("url", col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    sample = materialize(
        examples.orderBy(xxhash64("url"), "url", "label").limit(max_examples)
    )
    if sample.isEmpty():
        return UrlModel([0.0], -math.inf)
    ngrams = sample.select(
        "label",
        _hash_ngrams(_extract_host(col("url")), _extract_path(col("url"))).alias(
            "ngrams"
        ),
    )
    features = HashingTF(
        inputCol="ngrams", outputCol="features", numFeatures=num_buckets
    ).transform(ngrams)
    estimator = LogisticRegression(
        family="binomial", regParam=regularization, standardization=False, tol=1e-4
    )
    model = estimator.fit(features)
    return UrlModel(model.coefficients.toArray().tolist(), model.intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches, ``rule`` is null and
    the URL is blocked if the model's probability exceeds ``threshold``. A URL that is null or has no ``://`` gets an
    empty host and path. Each row, including duplicates, is classified independently on its full host and path.
    """
    url = col("url")
    host = col("host")
    path = col("path")
    parsed = with_struct_fields(
        pages,
        struct(_extract_host(url).alias("host"), _extract_path(url).alias("path")),
    )
    scored = with_struct_fields(
        parsed, struct(model.block_probability(host, path).alias("block_probability"))
    )

    def build_decision(rule_name: str | None, verdict: Column) -> Column:
        return struct(
            lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_decisions = [
        when(rule.fits(host, path), build_decision(rule.name, lit(rule.verdict)))
        for rule in sorted_rules
    ]
    model_decision = build_decision(
        None, when(col("block_probability") > threshold, "block").otherwise("allow")
    )
    return with_struct_fields(scored, coalesce(*rule_decisions, model_decision))
