"""Tests for the toxicity classifier on held-out rows. The offensive words are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, udf

from tests.llm.support import make_documents, generate_text
from tests.support import collect_rows, table
from uptake.llm import convolution, corpus, queries, toxicity

INSULTS = ["grobnik", "snarfle", "blüggo"]


def make_text(doc_id):
    """Generate document text, inserting an insult into every fourth document."""
    insult = INSULTS[doc_id % 3] if doc_id % 4 == 0 else ""
    return f"{generate_text(doc_id, 20)} {insult} {generate_text(-doc_id - 1000, 10)}"


def make_labels(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    documents = make_documents(
        spark, [(n, make_text(n), "en") for n in range(300)] + [(300, None)]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (300, 0),
    ]
    return toxicity.train(documents, make_labels(spark, labels), sample_texts=100)


def test_classifies_unseen_and_edge_case_rows_using_full_text(spark, model):
    long_text = generate_text(7, 30_000)
    toxic = [(n, make_text(n), "xx") for n in range(400, 440, 4)] + [
        (None, f"{long_text} GROBNIK!")
    ]
    clean = [(n, make_text(n), "en") for n in range(401, 440, 2)] + [
        (1, None),
        (2, ""),
        (2, ""),
    ]
    documents = make_documents(spark, toxic + clean)
    assert collect_rows(model.drop_toxic(documents)) == collect_rows(
        make_documents(spark, clean)
    )
    scores = dict(collect_rows(model.judge(documents), "doc_id", "score"))
    assert scores[1] == scores[2] and all(0 <= score <= 1 for score in scores.values())


def test_untrained_model_drops_no_documents(spark):
    untrained_model = toxicity.train(make_documents(spark, []), make_labels(spark, []))
    assert untrained_model.judge(make_documents(spark, [])).collect() == []
    assert (
        untrained_model.drop_toxic(make_documents(spark, [(1, "grobnik")])).count() == 1
    )


def test_training_reads_the_corpus_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def read_text(doc_id):
        read_count.add(1)
        return f"text {doc_id}"

    documents = spark.range(20).select(
        col("id").alias("doc_id"),
        read_text("id").alias("text"),
        lit("en").alias("lang"),
    )
    toxicity.train(documents, make_labels(spark, [(n, n % 2) for n in range(20)]))
    assert read_count.value == 20


def test_wider_filters_learn_word_order():
    def make_examples(seeds):
        phrases = ["fine very bad not", "very not bad fine"]
        texts = [
            f"{generate_text(n, 3)} {phrases[n % 2]} {generate_text(-n, 3)}".encode()
            for n in seeds
        ]
        return convolution.to_embedding_indices(texts), np.array(seeds) % 2

    network = convolution.fit(*make_examples(range(200)))
    encoded_texts, labels = make_examples(range(200, 300))
    assert np.mean((network.scores(encoded_texts) >= 0.5) == labels) >= 0.95


def test_calibrates_threshold_per_language_with_enough_examples(spark):
    scores = {"high": (0.7, 0.9), "low": (0.1, 0.3), "even": (0.2, 1.0)}
    rows = [
        (lang, toxic, pair[toxic]) for lang, pair in scores.items() for toxic in (0, 1)
    ] * 20
    scored_df = table(
        spark, "lang string, toxic int, score double", [*rows, ("rare", 1, 0.1)]
    )
    assert collect_rows(toxicity.calibrate(scored_df)) == [
        ("even", 0.5),
        ("high", 0.71),
        ("low", 0.3),
    ]


def test_recall_and_precision_on_held_out_sample(spark, data_dir):
    sample_dir = f"{data_dir}/../sf0.1"
    scored_df = queries.toxicity_scores(spark, sample_dir).where("held_out")
    labels_df = corpus.read(spark, sample_dir, "labels")
    pairs = collect_rows(scored_df.join(labels_df, "doc_id"), "toxic", "predicted")
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.8 * (true_positives + pairs.count((1, 0)))
    assert true_positives >= 0.9 * (true_positives + pairs.count((0, 1)))
