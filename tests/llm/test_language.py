"""Test rank-order n-gram language detection against a reference implementation and on held-out documents."""

import random
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import avg, col

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, random_text, make_texts_df
from tests.support import assert_same_rows, make_df
from tickloom.errors import InputError
from tickloom.llm import queries
from tickloom.llm.language import detect_language, fit_profiles
from tickloom.sources.inputs import read_table

LABELLED_SCHEMA = "lang string, text string"


def reference_profile(text: str, size: int) -> dict[str, int]:
    padded = [f"\1{word}\1" for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts["\1"]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def reference_prediction(
    text: str | None, profiles: dict[str, dict], size: int
) -> dict:
    if not any(map(str.isalpha, text or "")):
        return {"lang_pred": "und", "score": 0.0}
    doc_profile = reference_profile(text, 50)
    distance, lang = min(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else size
                for ngram, rank in doc_profile.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return {"lang_pred": lang, "score": 1 - distance / (len(doc_profile) * size)}


def test_matches_reference_implementation(spark):
    rng = random.Random(4)
    train_rows = [
        (lang, random_text(rng, 80, lang)) for lang in SYLLABLES for _ in range(5)
    ]
    train_rows += [("twin", text) for lang, text in train_rows if lang == "aa"] + [
        train_rows[-1]
    ]
    profiles = fit_profiles(
        make_df(
            spark,
            [*train_rows, (None, "zzz"), ("aa", None), ("mute", "1")],
            LABELLED_SCHEMA,
        ),
        size=120,
    )
    expected_profiles = {
        name: reference_profile(
            " ".join(text for lang, text in train_rows if lang == name), 120
        )
        for name, _ in train_rows
    }
    assert profiles.grams.keys() == expected_profiles.keys()

    texts = [
        random_text(rng, count, lang).title()
        for lang in SYLLABLES
        for count in (1, 5, 300)
    ]
    texts += ["Ελληνικά", f"{random_text(rng, 5, 'aa')} {texts[5] * 1200}"]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *texts]), (None, "x"), (4, "x")]
    result_df = detect_language(
        make_texts_df(spark, rows, "SCORE", "lang_pred"), profiles, document_grams=50
    ).drop("text")
    assert_same_rows(
        result_df,
        [
            {
                "doc_id": doc_id,
                "extra": "junk",
                **reference_prediction(text, expected_profiles, 120),
            }
            for doc_id, text in rows
        ],
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    assert predictions.filter("held_out").agg(avg(is_correct)).first()[0] > 0.98


def test_language_is_undetermined_without_training_labels(spark):
    profiles = fit_profiles(make_df(spark, [], LABELLED_SCHEMA))
    assert detect_language(make_texts_df(spark, [(1, "word")]), profiles).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]
    assert detect_language(make_texts_df(spark, []), profiles).isEmpty()


def test_rejects_too_many_languages(spark):
    with pytest.raises(InputError, match="more than 2"):
        fit_profiles(
            make_df(spark, [(lang, "word") for lang in "abc"], LABELLED_SCHEMA),
            max_languages=2,
        )
