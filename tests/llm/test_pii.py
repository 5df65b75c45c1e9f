"""Test base PII spans against reference regexes, and the trained model on injected and held-out spans.

All names, numbers, addresses and keys in this file are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, when, xxhash64

from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, random_text, make_texts_df
from tests.support import collect_by_key, collect_records, write_table
from tickloom.llm import queries
from tickloom.llm.pii import (
    estimate_reliabilities,
    find_pii,
    train_pii_model,
    redact,
    sample_training_spans,
)
from tickloom.llm.pii_labelers import find_base_spans, candidates

CARD = "4539 1488 0343 6467"
FRAGMENTS = [
    *"a_@.+- (é🙂1٣",
    "x@y.z",
    "@b.c",
    "1.2",
    ".255",
    ".256",
    ".0007",
    "+1 555",
    "0000",
    CARD,
]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_base_spans_match_reference_regexes(fragments):
    assert find_base_spans("".join(fragments)) == reference_spans("".join(fragments))


@pytest.mark.parametrize("unit", ["a", "7", "1 ", "@", "a1", "+1(", "a:", "Ab"])
def test_long_repetitive_text_has_no_candidates(unit):
    assert candidates(unit * 200_000) == []


def test_estimates_labeler_reliabilities_without_labels():
    rng = np.random.default_rng(17)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    labels = rng.choice([-1, 1], size=(40_000, 1))
    votes = np.where(rng.random((40_000, 5)) < true_reliabilities, labels, -labels) * (
        rng.random((40_000, 5)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.02)


@pytest.mark.parametrize("per_kind", [1, 100])
def test_samples_smallest_hashes_for_common_and_rare_kinds(spark, per_kind):
    kind_col = when(col("id") < 7, "card").otherwise("email").alias("kind")
    spans = spark.range(5000).select(
        kind_col, array(lit(1)).alias("votes"), array("id").alias("features")
    )
    sorted_by_hash = spans.orderBy(xxhash64("votes", "features")).collect()
    sample = sample_training_spans(spans, per_kind)
    for kind in ("card", "email"):
        expected = [row.features for row in sorted_by_hash if row.kind == kind][
            :per_kind
        ]
        assert [row.features for row in sample if row.kind == kind] == expected


def generate_pii_cases(rng: random.Random) -> list[tuple[str, str, str | None]]:
    """Generate (context prefix, value, PII kind) tuples. The kind is None for non-PII values."""
    number = rng.randint(1000, 9999)
    key = rng.randbytes(16).hex()
    return [
        ("please call", f"(415) 555-{number}", "phone"),
        ("invoice", f"415 555 {number}", None),
        ("password", key, "secret"),
        ("commit", key, None),
        ("born", f"19{number // 100}-04-17", "birth_date"),
        ("released", f"19{number // 100}-04-17", None),
        (
            "patient",
            f"{rng.choice(['Maria', 'Peter'])} {rng.choice(['Garcia', 'Weber'])}",
            "name",
        ),
        ("visit", "Granite Museum", None),
        ("lives at", f"{number} Alder Road", "address"),
        ("ssn", f"219-09-{number}", "account"),
        ("write", f"kim{number} [at] example [dot] org", "email"),
    ]


def test_detects_held_out_spans_without_false_positives(spark):
    rng = random.Random(18)

    def make_docs(cases: list[tuple]):
        texts = [
            f"{random_text(rng, 6)} {prefix} {value} {random_text(rng, 6)}"
            for prefix, value, _ in cases
        ]
        return make_texts_df(spark, enumerate(texts), "pii", "spans")

    model = train_pii_model(
        make_docs([case for _ in range(30) for case in generate_pii_cases(rng)])
    )
    # No labeler recognizes the name or prefix in the final case, so only the classifier can detect it.
    held_out = [
        *generate_pii_cases(rng),
        *generate_pii_cases(rng),
        ("patient", "Orsolya Vantongeren", "name"),
    ]
    for row in collect_records(find_pii(make_docs(held_out), model)):
        _, value, kind = held_out[row["doc_id"]]
        actual = [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["pii"]
        ]
        assert actual == ([(kind, value)] if kind else [])


def test_query_reports_base_span_offsets_in_code_points(spark, tmp_path):
    pii_text = f"🙂 +1 (415) 555-0101, {CARD}; 10.0.0.7 or 10.0.0.256 é@x.y b@c.org a@c.org, call 415-555-0199"
    texts = [
        *EDGE_CASE_TEXTS,
        pii_text,
        f"{random_text(random.Random(19), 50_000)} {pii_text}",
    ]
    write_table(tmp_path, "documents", enumerate(texts), TEXTS_SCHEMA)
    actual = collect_by_key(queries.pii_spans(spark, str(tmp_path)), "doc_id")
    for doc_id, text in enumerate(texts):
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text or "")
        ]
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        model_spans = [f"phone:{len(text) - 12}:{len(text)}"] if base_spans else []
        assert actual[doc_id]["spans"] == ",".join(base_spans + model_spans)
    assert [actual[6][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [
        2,
        1,
        1,
        1,
    ]


def test_model_trained_on_empty_input_still_redacts_every_row(spark):
    model = train_pii_model(make_texts_df(spark, []))
    rows = [
        (1, "to a@b.org, +44 10.20.30.40"),
        (1, "to a@b.org, +44 10.20.30.40"),
        (None, "plain"),
        (2, None),
    ]
    redacted = sorted(
        row.text for row in redact(make_texts_df(spark, rows), model).collect()
    )
    assert redacted == ["", "plain", "to [EMAIL], [PHONE]", "to [EMAIL], [PHONE]"]
    assert find_pii(make_texts_df(spark, []), model).isEmpty()
