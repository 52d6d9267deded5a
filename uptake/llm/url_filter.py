"""URL filtering with allow and block rules, falling back to logistic regression.

The features are hashed character n-grams of the host and the path. Features, gradients and scores
are all Spark expressions; only the fixed-size weight vector is passed between training steps.
"""

import json
from collections.abc import Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    from_csv,
    from_json,
    inline,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    tanh,
    transform,
    when,
)

from uptake.llm.corpus import lower_ascii
from uptake.operators.distribution import cached, evaluate_once

NUM_FEATURES = 2**15
NGRAM_SIZES = (3, 4, 5)

STEPS = 30
STEP_SIZE = 12.0
MOMENTUM = 0.9
L2_PENALTY = 1e-4
# The intercept is a constant feature with this value; its weight is last in the weight vector.
INTERCEPT_VALUE = 0.3
EXAMPLES_PER_TASK = 50_000


class Rule(NamedTuple):
    """A verdict for the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, text: str) -> "Rule":
        """A rule written like `example.com/en/`. A host alone stands for all its paths."""
        host, slash, path = text.partition("/")
        return cls(verdict, host.encode().lower().decode(), slash + path)


def load_seed_labels(spark: SparkSession) -> DataFrame:
    """Load the bundled synthetic `url` examples, with `blocked` set to 1 for spam, ads, etc."""
    text = (files("uptake.llm") / "labelled_urls.csv").read_text(encoding="utf-8")
    lines = explode(lit(text.splitlines()[1:])).alias("line")
    parsed = from_csv("line", "blocked int, url string").alias("row")
    return (
        spark.range(0, 1, 1, 1)
        .select(lines)
        .select(parsed)
        .select("row.url", "row.blocked")
    )


def train(labelled: DataFrame) -> list[float]:
    """Fit weights to `url` and `blocked` (0 or 1) by full-batch Nesterov gradient descent.

    Rows with a null label are ignored. If no rows remain, all weights are 0 and nothing is blocked.
    """
    examples = _with_url_parts(
        labelled.where("blocked IS NOT NULL"), col("blocked").cast("int")
    )
    weights, velocity = [0.0] * (NUM_FEATURES + 1), [0.0] * (NUM_FEATURES + 1)
    if not (num_examples := examples.count()):
        return weights
    examples = examples.select("blocked", _features().alias("features"))
    with cached(examples.coalesce(num_examples // EXAMPLES_PER_TASK + 1)) as examples:
        for _ in range(STEPS):
            lookahead = [w + MOMENTUM * v for w, v in zip(weights, velocity)]
            error = (_probability(col("features"), lookahead) - col("blocked")).alias(
                "error"
            )
            terms = examples.select(error, "features").select(
                "error", inline("features")
            )
            gradient_df = terms.groupBy("index").agg(
                F.sum(col("error") * col("value")) / num_examples
            )
            gradient = dict(gradient_df.collect())
            velocity = [
                MOMENTUM * v - STEP_SIZE * (gradient.get(index, 0.0) + L2_PENALTY * w)
                for index, (v, w) in enumerate(zip(velocity, lookahead))
            ]
            weights = [w + v for w, v in zip(weights, velocity)]
    return weights


def judge(
    pages: DataFrame, rules: Sequence[Rule], weights: Sequence[float]
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `score` for each input row.

    The longest matching rule applies, with ties going to the first listed. If no rule matches, a
    URL is blocked when its score, the model's probability, exceeds 0.5. A null URL or one without
    `://` has an empty host and path, and URLs are never truncated. Duplicate rows and rows with a
    null id are classified like any other. Other columns are ignored.
    """
    host, path = col("host"), col("path")
    no_match = lit(None).cast("struct<rule: string, verdict: string>")

    def match_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        name = lit(rule.host + rule.path).alias("rule")
        return when(is_match, struct(name, lit(rule.verdict).alias("verdict")))

    rule_matches = map(
        match_rule, sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    model_verdict = when(col("score") > 0.5, "block").otherwise("allow")
    verdict = coalesce("ruling.verdict", model_verdict).alias("verdict")
    # Without evaluate_once, in-memory rows would be scored before the weights are constant-folded.
    return (
        evaluate_once(_with_url_parts(pages, col("page_id")), features=_features())
        .withColumn("ruling", coalesce(*rule_matches, no_match))
        .withColumn("score", _probability(col("features"), weights))
        .select("page_id", "host", "path", "ruling.rule", verdict, "score")
    )


def _with_url_parts(df: DataFrame, passthrough_col: Column) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return df.select(
        passthrough_col, lower_ascii(host).alias("host"), path.alias("path")
    )


def _features() -> Column:
    """Build a sparse (`index`, `value`) array, with each URL part's n-grams L2-normalized."""

    def make_feature(index: Column, value: Column) -> Column:
        return struct(index.alias("index"), value.alias("value"))

    def extract_ngram_features(part: str) -> Column:
        padded = concat(lit("^"), lower_ascii(col(part)), lit("$"))
        ngrams = (
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in NGRAM_SIZES
        )
        indices = transform(
            concat(*ngrams), lambda g: pmod(F.hash(lit(part), g), NUM_FEATURES)
        )

        def to_normalized_features(ngram_indices: Column) -> Column:
            return transform(
                ngram_indices,
                lambda index: make_feature(index, 1 / sqrt(size(ngram_indices))),
            )

        return flatten(transform(array(indices), to_normalized_features))

    intercept = array(make_feature(lit(NUM_FEATURES), lit(INTERCEPT_VALUE)))
    return concat(
        extract_ngram_features("host"), extract_ngram_features("path"), intercept
    )


def _probability(features: Column, weights: Sequence[float]) -> Column:
    # A single JSON literal is constant-folded; a list would create one expression per weight.
    weight_array = from_json(lit(json.dumps(list(weights))), "array<double>")
    margin = aggregate(
        features, lit(0.0), lambda acc, x: acc + weight_array[x["index"]] * x["value"]
    )
    return 0.5 + 0.5 * tanh(margin / 2)
