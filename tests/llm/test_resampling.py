import os
from collections import Counter
from math import log, sqrt

import pytest
from pyspark.sql.functions import avg, col

from stopwise.llm import jobs
from stopwise.llm.ngram_models import MarkerModel, StyleModel
from stopwise.llm.resampling import (
    N_FOLDS,
    classify_quality,
    gumbel_key,
    importance_weights,
    is_in_top_k,
)
from stopwise.sources.inputs import read_table
from stopwise.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, split_words

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def grams(text):
    words = split_words(text)
    return [*words, *((a, b) if a != b else () for a, b in zip([None, *words], words))]


def test_style_weights_match_ngram_log_likelihood_ratio(spark, small_blocks):
    generator = TextGenerator(1, n_words=8)
    model = StyleModel()
    texts = [generator.text(generator.random.randint(1, 90)) for _ in range(40)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generator.text(20_000)]))
    rows += rows[:1]
    docs = documents(spark, rows)
    examples = create_literal_df(
        spark, "doc_id long, target boolean", [(n, n < 15) for n in range(20)] * 2
    )
    folds = dict(
        docs.selectExpr(
            "doc_id", f"pmod(xxhash64(ifnull(text, '')), {N_FOLDS})"
        ).collect()
    )
    raw_counts = Counter(gram for _, text in rows for gram in grams(text))

    actual = sorted(importance_weights(docs, examples, {"target": model}).collect())
    for row, (doc_id, text) in zip(actual, sorted(rows), strict=True):
        out_of_fold = (t for n, t in rows if n < 15 and folds[n] != folds[doc_id])
        target_counts, prior = (
            Counter(gram for t in out_of_fold for gram in grams(t)),
            model.prior_count,
        )
        scale = target_counts.total() / raw_counts.total()
        log_ratio = sum(
            log((target_counts[g] + prior) / (scale * raw_counts[g] + prior))
            for g in grams(text)
        )
        expected = log_ratio * model.passage_words / max(1, len(split_words(text)))
        assert row == (doc_id, pytest.approx(expected, abs=1e-3))


def test_detects_markers_in_unseen_word_forms_and_long_texts(spark, small_blocks):
    # "grumbl" is a synthetic toxic stem. It has a different suffix in every document.
    generator = TextGenerator(3, n_words=300)
    rows = [
        (n, generator.text(100) + (f" grumbl{n}" if n % 10 == 0 else ""))
        for n in range(400)
    ]
    rows += [
        (1000, f"{generator.text(20_000)} GRUMBLING!"),
        (1001, generator.text(20_000)),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 2001)
    examples = create_literal_df(
        spark, "doc_id long, rude boolean", [(n, n % 10 == 0) for n in range(400)]
    )
    weights = dict(
        importance_weights(
            documents(spark, rows), examples, {"rude": MarkerModel()}
        ).collect()
    )
    toxic_ids = {*range(0, 400, 10), 1000}
    assert weights.keys() == dict(rows).keys()
    assert all(
        weight > 0 if n in toxic_ids else weight == 0 for n, weight in weights.items()
    )


def test_marker_weights_match_log_ratio_of_discriminative_words(spark):
    # These synthetic words are too short to stem. Only "zz" separates the two classes.
    texts = [f"aa {n} {'zz zz' * (n % 4 == 0)}" for n in range(120)] + [
        "zz" + " aa" * 1023
    ]
    docs = documents(spark, list(enumerate(texts)))
    model = MarkerModel()
    examples = create_literal_df(
        spark, "doc_id long, rude boolean", [(n, n % 4 == 0) for n in range(100)]
    )
    folds = dict(
        docs.selectExpr("doc_id", f"pmod(xxhash64(text), {N_FOLDS})").collect()
    )
    doc_freq = Counter(word for text in texts for word in set(text.split()))
    for doc_id, weight in importance_weights(docs, examples, {"rude": model}).collect():
        n_toxic = sum(folds[n] != folds[doc_id] for n in range(0, 100, 4))
        log_ratio = log(
            (n_toxic + 1) / (doc_freq["zz"] * 3 * n_toxic / doc_freq.total() + 1)
        )
        damping = model.temperature * sqrt(max(1, len(texts[doc_id].split()) / 256))
        assert weight == pytest.approx(
            ("zz" in texts[doc_id]) * log_ratio / damping, abs=1e-4
        )


def test_job_thresholds_minimize_misclassification_cost(spark, medium_dir):
    keys = {
        "good": gumbel_key("log_weight"),
        "harmless": -gumbel_key("toxic_log_weight"),
    }
    df = jobs.quality_decisions(spark, medium_dir).withColumns(keys)
    df = df.join(read_table(spark, medium_dir, "labels"), "doc_id", "left").toPandas()
    labeled, expected = df.dropna(), True
    for key, positive in {
        "good": labeled.quality == 1,
        "harmless": labeled.toxic == 0,
    }.items():
        costs = {
            cutoff: 4 * (positive & (labeled[key] <= cutoff)).sum()
            + (~positive & (labeled[key] > cutoff)).sum()
            for cutoff in labeled[key].sort_values().rolling(2).mean().dropna()
        }
        expected &= df[key] > min(costs, key=costs.get)
    assert list(df.keep) == list(expected) and 0.5 < df.keep.mean() < 1


def test_keeps_all_duplicate_rows_tied_at_threshold(spark):
    docs = documents(spark, [(doc_id, "one text") for doc_id in range(4)] * 3)
    selected = (
        classify_quality(docs, create_literal_df(spark, LABEL_SCHEMA), k=4)
        .where("keep")
        .collect()
    )
    assert list(Counter(row.doc_id for row in selected).values()) == [3, 3]


def test_top_k_samples_in_proportion_to_weights(spark):
    df = spark.range(40_000).selectExpr(
        "id AS doc_id", "ln(IF(id % 2 = 0, 3, 1)) AS log_weight"
    )
    sampled = df.where(is_in_top_k(df, gumbel_key("log_weight"), 1000)).collect()
    assert len(sampled) == 1000
    assert sum(row.doc_id % 2 == 0 for row in sampled) == pytest.approx(750, abs=45)


def test_rejects_synthetic_spam_and_toxic_documents(spark):
    generator = TextGenerator(2, n_words=300)
    rows = []
    labels = []
    for doc_id in range(1500):
        words, category = generator.words(150), doc_id % 10
        if category == 0:
            words = [
                f"{word.upper()}!!" if doc_id % 20 else f"spam{doc_id}"
                for word in words
            ]
        if category == 1:
            words[::30] = generator.random.choices(
                ["grumblewort", "snarfle", "blarg"], k=5
            )
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(category != 0), int(category == 1)))
    labels = [*labels[:600], labels[0], (700, None, None), (None, 1, 0), (10**9, 0, 1)]
    actual = classify_quality(
        documents(spark, rows), create_literal_df(spark, LABEL_SCHEMA, labels)
    ).collect()
    assert {row.doc_id for row in actual if row.keep} == {
        n for n in range(1500) if n % 10 > 1
    }


def test_predicts_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    decisions_df = classify_quality(docs, labels.where("doc_id % 3 > 0"))
    held_out_df = decisions_df.join(
        labels.where("doc_id % 3 = 0 AND toxic = 0"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.15
    toxic_df = decisions_df.join(
        labels.where("doc_id % 3 = 0 AND toxic = 1 AND quality = 1"), "doc_id"
    )
    assert toxic_df.where("keep").count() <= toxic_df.count() / 2


def test_rejects_most_held_out_toxic_documents_with_more_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    decisions_df = classify_quality(docs, labels.where("doc_id % 3 > 0"))
    held_out_df = decisions_df.join(
        labels.where("doc_id % 3 = 0 AND quality = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("toxic").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[0] >= 0.99 and keep_rates[1] <= 0.15


@pytest.mark.parametrize(
    "texts, k, n_kept",
    [
        ([], None, 0),
        (EDGE_CASE_TEXTS, None, len(EDGE_CASE_TEXTS)),
        (EDGE_CASE_TEXTS, 2, 2),
    ],
)
def test_keeps_all_documents_without_labels_unless_k_is_set(spark, texts, k, n_kept):
    result_df = classify_quality(
        documents(spark, list(enumerate(texts))),
        create_literal_df(spark, LABEL_SCHEMA),
        k,
    )
    assert (result_df.count(), result_df.where("keep").count()) == (len(texts), n_kept)
