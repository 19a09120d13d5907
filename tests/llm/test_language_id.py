"""Tests for language identification, using held-out accuracy and synthetic language mixtures."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from survey_lake.llm import language_id, queries
from survey_lake.llm.texts import sizes_to_offsets
from tests.compare import assert_same_rows, sorted_column_values, frame, records
from tests.llm.corpus import documents, read_exported_rows

# Syllables used to generate text in three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne"],
    "bb": ["str", "ung", "öch", "eit", "pf"],
    "cc": ["жа", "ло", "ми", "ще"],
}


def generate_language_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4)))
        for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return frame(
        spark,
        [{"lang": lang, "text": text} for lang, text in rows],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, n_words, 1))
        for lang, n_words in [("aa", 20_000), ("bb", 500), ("cc", 2000)]
    ]
    return language_id.train_language_model(
        make_labelled_df(
            spark,
            [
                *rows,
                (None, generate_language_text("bb", 9000)),
                ("dd", None),
                ("aa", ""),
            ],
        )
    )


def predict_languages(spark, model, texts):
    prediction_col = language_id.identify_language(spark, model, F.col("text")).alias(
        "found"
    )
    rows = records(
        documents(spark, list(enumerate(texts)))
        .select("doc_id", prediction_col)
        .orderBy("doc_id")
    )
    return [row["found"] for row in rows]


def test_identifies_monolingual_text_regardless_of_case_or_length(spark, model):
    texts = [
        generate_language_text("aa", 5),
        generate_language_text("bb", 80).upper(),
        generate_language_text("cc", 300_000),
        "1234 " * 500 + generate_language_text("bb", 9),
    ]
    predictions = predict_languages(spark, model, texts)
    assert [row["mixture"] for row in predictions] == [
        [{"lang": lang, "share": 1.0}] for lang in ("aa", "bb", "cc", "bb")
    ]
    assert all(row["score"] > 0.99 for row in predictions)


def test_estimates_language_shares_in_mixed_text(spark, model):
    text_by_lang = {
        "bb": generate_language_text("bb", 600),
        "aa": generate_language_text("aa", 400),
        "cc": generate_language_text("cc", 100),
    }
    [prediction] = predict_languages(
        spark, model, [" ".join(reversed(text_by_lang.values()))]
    )
    total_bytes = sum(len(text.encode()) for text in text_by_lang.values())
    assert prediction["lang"] == "bb"
    assert prediction["mixture"] == [
        {
            "lang": lang,
            "share": pytest.approx(len(text.encode()) / total_bytes, abs=0.02),
        }
        for lang, text in text_by_lang.items()
    ]


def test_detects_any_number_of_languages(spark):
    def generate_words(alphabet, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(300))

    alphabets = ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]
    model = language_id.train_language_model(
        make_labelled_df(
            spark, [(alphabet, generate_words(alphabet, 1)) for alphabet in alphabets]
        )
    )
    texts = [
        " ".join(generate_words(alphabet, 2) for alphabet in alphabets[:n_languages])
        for n_languages in range(1, 7)
    ]
    for n_languages, prediction in enumerate(predict_languages(spark, model, texts), 1):
        shares = {
            component["lang"]: component["share"] for component in prediction["mixture"]
        }
        assert shares == dict.fromkeys(
            alphabets[:n_languages], pytest.approx(1 / n_languages, abs=0.02)
        )


def test_selected_mixture_matches_exhaustive_subset_search():
    def fit_mixture(likelihoods, subset):
        shares = np.isin(range(5), subset) / len(subset)
        for _ in range(300):
            shares = (likelihoods * shares[:, None] / (shares @ likelihoods)).mean(
                axis=1
            )
        return (
            np.log(shares @ likelihoods).sum()
            - 2 * len(subset) * np.log(likelihoods.shape[1] + 1),
            shares.tolist(),
        )

    rng = np.random.default_rng(1)
    subsets = [
        subset for size in range(1, 6) for subset in combinations(range(5), size)
    ]
    true_langs = [
        rng.choice(5, rng.integers(1, 90), p=rng.dirichlet([0.6] * 5))
        for _ in range(25)
    ]
    log_likelihoods = [
        np.where(np.arange(5)[:, None] == langs, 0, -rng.uniform(5, 9, (5, len(langs))))
        for langs in true_langs
    ]
    actual, _ = language_id._select_best_mixture(
        np.hstack(log_likelihoods),
        sizes_to_offsets(list(map(len, true_langs))),
        penalty=2,
    )
    expected = [
        max(fit_mixture(np.exp(doc_log_likelihoods), subset) for subset in subsets)[1]
        for doc_log_likelihoods in log_likelihoods
    ]
    assert actual.T == pytest.approx(np.array(expected), abs=1e-3)


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="max_model_bytes"):
        language_id.train_language_model(
            make_labelled_df(spark, [(str(n), "x") for n in range(257)]),
            max_model_bytes=1000,
        )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", " \n", "12 + 3", "… ☃ €", "x", "漢"]
    )
    assert predictions[:5] == [{"lang": "und", "score": 0.0, "mixture": []}] * 5
    assert all(
        row["lang"] in SYLLABLES and 0 < row["score"] <= 1 for row in predictions[5:]
    )


def test_predictions_are_independent_of_other_rows_in_batch(spark, model):
    texts = ["ka", "ж", "pf", "lo", "öch."]
    assert predict_languages(spark, model, texts) == [
        predict_languages(spark, model, [text])[0] for text in texts
    ]


def test_filter_drops_low_score_rows_and_preserves_the_rest(spark, model):
    mixed_text = " ".join(
        generate_language_text(lang, n_words)
        for lang, n_words in [("aa", 300), ("bb", 220), ("cc", 170)]
    )
    docs_df = documents(
        spark,
        [
            *[(1, generate_language_text("aa", 9))] * 2,
            (None, "ung"),
            (2, None),
            (3, "42"),
            (4, mixed_text),
        ],
    )
    filtered_df = language_id.filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted_column_values(filtered_df, "doc_id") == [None, 1, 1]
    assert (
        language_id.filter_by_language_score(documents(spark, []), model).count() == 0
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    assert (
        predict_languages(
            spark,
            language_id.train_language_model(make_labelled_df(spark, [])),
            ["text"],
        )[0]["lang"]
        == "und"
    )


def test_held_out_accuracy(spark, small):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_exported_rows(small, "documents")
    }
    predictions = records(queries.document_languages(spark, small))
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(true_labels)
    assert sum(is_correct) / len(is_correct) >= 0.97


def test_held_out_labels_do_not_affect_predictions(spark, small, tmp_path):
    rows = read_exported_rows(small, "documents")
    relabelled = [
        (
            row | {"lang": "xx"}
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
            else row
        )
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert_same_rows(
        queries.document_languages(spark, str(tmp_path)),
        queries.document_languages(spark, small),
    )


def test_model_stays_small_and_accurate_with_hundreds_of_languages(spark):
    # Each synthetic language has three unique characters.
    alphabets = [
        "".join(chr(0x4E00 + 67 * i + offset) for offset in range(3))
        for i in range(300)
    ]
    rows = [
        (f"l{i}", f"{alphabet} {alphabet[::-1]} " * 5)
        for i, alphabet in enumerate(alphabets)
    ]
    docs_df = spark.createDataFrame(
        [*rows, ("digits", "123")], "lang string, text string"
    ).coalesce(2)
    model = language_id.train_language_model(docs_df)
    assert model.languages == sorted(lang for lang, _ in rows)
    assert model.buckets.nbytes + model.gains.nbytes < 200_000
    predictions = docs_df.select(
        "lang", language_id.identify_language(spark, model, docs_df.text)["lang"]
    ).collect()
    assert dict(predictions) == {lang: lang for lang, _ in rows} | {"digits": "und"}
