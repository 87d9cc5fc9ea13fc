"""Allow or block pages by URL, using a matching rule first and falling back to a model.

The model is a logistic regression on hashed character n-grams of the host and the path, so it
generalizes from a small labelled dataset to unseen sites. No shuffle is required.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from landfall.llm.corpus import bounded_sample, lower_ascii, read_table
from landfall.llm.examples.urls import generate_labelled_urls

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
N_FEATURES = 1 << 17
MAX_EXAMPLES = 200_000

# Each training iteration runs a job over the sample, so keep a small sample in a single task.
_EXAMPLES_PER_TASK = 20_000
_ADDED_COLUMNS = ("host", "path", "rule", "verdict", "block_score")


class Rule(NamedTuple):
    """An allow or block rule that matches a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


SITE_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def parse_host_and_path(url_col: str = "url") -> tuple[Column, Column]:
    """Extract the lowercased host and the path; both empty if the URL is null or lacks ``://``."""
    url, pattern = (
        coalesce(col(url_col).cast("string"), lit("")),
        "://([^/?#]*)([^?#]*)",
    )
    return lower_ascii(regexp_extract(url, pattern, 1)), regexp_extract(url, pattern, 2)


def train_url_model(
    labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> PipelineModel:
    """Train on at most ``max_examples`` rows with non-null ``url`` and ``blocked`` values."""
    sample_df = bounded_sample(
        labelled_df.select("url", "blocked").dropna(), max_examples, "url"
    )
    if not (n_rows := sample_df.count()):
        raise ValueError("The model needs labelled addresses to learn from")
    sample_df = sample_df.coalesce(math.ceil(n_rows / _EXAMPLES_PER_TASK))
    train_df = sample_df.select(
        _extract_ngrams(*parse_host_and_path()),
        col("blocked").cast("double").alias("label"),
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    classifier = LogisticRegression(
        family="binomial", regParam=3e-4, standardization=False, tol=1e-3
    )
    return Pipeline(stages=[hashing_tf, classifier]).fit(train_df)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    model: PipelineModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify URLs, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest matching rule applies, with ties resolved in favour of blocking. If no rule matches,
    a page is blocked when its score exceeds ``threshold``. A null or malformed ``url`` is scored
    with an empty host and path. By default the model is trained on the built-in examples. Rows are
    classified independently.
    """
    model = model or train_url_model(generate_labelled_urls(pages.sparkSession))
    host, path = parse_host_and_path()
    parsed_df = pages.drop(*_ADDED_COLUMNS).select(
        struct("*").alias("page"), host.alias("host"), path.alias("path")
    )
    scored_df = model.transform(
        parsed_df.select("*", _extract_ngrams(col("host"), col("path")))
    )
    rule = _match_best_rule(rules)
    score = vector_to_array(col("probability"))[1]
    verdict = coalesce(rule[1], when(score > threshold, BLOCK).otherwise(ALLOW))
    added_cols = (col("host"), col("path"), rule[0], verdict, score)
    return scored_df.select(
        "page.*",
        *(column.alias(name) for column, name in zip(added_cols, _ADDED_COLUMNS)),
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the site rules, falling back to the model."""
    return judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES).select(
        "page_id", *_ADDED_COLUMNS
    )


def _extract_ngrams(host: Column, path: Column) -> Column:
    """Extract host and path n-grams, plus prefixed host n-grams as separate features."""

    def char_ngrams(text: Column) -> Column:
        patterns = (lit(f"(?s)(?=(.{{{size}}}))") for size in NGRAM_SIZES)
        return concat(*(regexp_extract_all(text, pattern, 1) for pattern in patterns))

    def normalize(part: Column) -> Column:
        return concat(lit(" "), translate(lower(part), "./-_", "    "), lit(" "))

    host_features = transform(
        char_ngrams(normalize(host)), lambda ngram: concat(lit("host:"), ngram)
    )
    return concat(
        host_features, char_ngrams(normalize(host)), char_ngrams(normalize(path))
    ).alias("grams")


def _match_best_rule(rules: Sequence[Rule]) -> Column:
    """Return ``[name, verdict]`` for the highest-priority matching rule; null if none matches."""
    dotted_host = concat(lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    matches = (
        when(
            dotted_host.endswith("." + rule.host) & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("array<string>"))
