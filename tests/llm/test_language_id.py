"""Test language identification on held-out data, and with little or no training data."""

import random
import zlib

import pyarrow as pa

from idloom.functions.frames import create_local_df
from idloom.llm import jobs
from idloom.llm.language_id import fit_language_model, identify_language, ngram_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_sample_column,
    write_table,
)

# Synthetic languages. The first two are closely related and differ in one syllable.
SYLLABLES = {
    "es": "la do mi ca ción",
    "pt": "la do mi ca ção",
    "de": "sch ein ung keit",
    "xx": "ко ра ли ще",
}


def generate_labelled_rows(n_rows):
    rng, rows = random.Random(0), []
    for doc_id in range(n_rows):
        lang = rng.choice(list(SYLLABLES))
        words = ("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(25))
        rows.append((doc_id, " ".join(words), lang))
    return rows


def test_sample_held_out_accuracy(spark, sample_dir):
    true_labels = read_sample_column(sample_dir, "documents", "lang")
    rows = collect_by_id(jobs.document_languages(spark, sample_dir))
    assert rows.keys() == true_labels.keys() and all(
        0 <= row.score <= 1 for row in rows.values()
    )
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    is_correct = [
        row.lang_pred == true_labels[doc_id]
        for doc_id, row in rows.items()
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_distinguishes_related_languages_without_label_leakage(spark, tmp_path):
    doc_ids, texts, true_labels = zip(*generate_labelled_rows(600))
    input_labels = [
        "wrong" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else lang
        for doc_id, lang in zip(doc_ids, true_labels)
    ]
    rows = collect_by_id(
        jobs.document_languages(
            spark,
            write_table(
                tmp_path, "documents", doc_id=doc_ids, text=texts, lang=input_labels
            ),
        )
    )
    assert [rows[doc_id].lang_pred for doc_id in doc_ids] == list(true_labels)


def test_model_is_hierarchical_and_independent_of_partitioning(spark):
    train_df = create_local_df(
        spark,
        [*generate_labelled_rows(300), (300, None, "es"), (301, "la", None)],
        "doc_id long, text string, lang string",
    )
    model, repartitioned_model = (
        fit_language_model(train_df.repartition(n), sample_rows=120) for n in (1, 4)
    )
    assert {
        family: list(classifier.labels) for family, classifier in model.within.items()
    } == {
        "germanic": ["de"],
        "romance": ["es", "pt"],
        "xx": ["xx"],
    }
    assert (model.between.weights == repartitioned_model.between.weights).all()

    texts = [*EDGE_CASE_TEXTS, "1 " * 500_000 + "scheinkeit"]
    predictions = collect_by_id(
        identify_language(make_documents_df(spark, texts), model)
    )
    assert [
        doc_id
        for doc_id, row in sorted(predictions.items())
        if (row.lang_pred, row.score) == ("und", 0)
    ] == [0, 1, 2, 4, 5]
    assert predictions[len(texts) - 1].lang_pred == "de"


def test_ngram_features_are_independent_of_batching():
    texts = ["a", "", "Ab cd!", "?", "ÉÉ x"]
    batch_features = ngram_features(pa.array(texts))
    assert all(
        (ngram_features(pa.array([text]))[0] == row).all()
        for text, row in zip(texts, batch_features)
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = make_documents_df(spark, ["some words"])
    assert identify_language(docs_df, fit_language_model(docs_df)).first()[-2:] == (
        "und",
        0,
    )
