"""Test the CRF against brute force, format matching against reference regexes, and the PII tagger on held-out text.

All names, addresses, numbers and secrets are synthetic.
"""

import re
from dataclasses import astuple
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import personal_data
from orderloom.llm.crf import ChainCrf
from orderloom.llm.personal_data import (
    SPANS_SCHEMA,
    find_personal_data,
    fit_tagger,
    match_formats,
    redact,
    score_tagger,
)
from orderloom.llm.planted_examples import (
    inject_synthetic_value,
    generate_synthetic_examples,
)
from orderloom.llm.queries import read_corpus_table
from tests.llm.plain import reference_format_spans
from tests.llm.support import EDGE_CASE_TEXTS, documents, table
from tests.support.rows import values

SEQUENCE_OFFSETS = np.array([0, 3, 4, 9, 11, 16])


def make_small_crf(seed):
    rng = np.random.default_rng(seed)
    crf = ChainCrf(
        rng.normal(size=(6, 3)), rng.normal(size=(3, 3)), np.array([0, 0, -np.inf])
    )
    crf.transitions[0, 2] = -np.inf
    return crf, rng.integers(6, size=(2, SEQUENCE_OFFSETS[-1]))


def score_all_labellings(crf, features):
    emissions = crf.weights[features].sum(axis=0)
    return {
        labels: crf.openings[labels[0]]
        + sum(emissions[i, label] for i, label in enumerate(labels))
        + sum(crf.transitions[transition] for transition in pairwise(labels))
        for labels in product(range(3), repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(5))
def test_decode_returns_highest_scoring_label_sequence(seed):
    crf, features = make_small_crf(seed)
    sequence_scores = [
        score_all_labellings(crf, features[:, start:stop])
        for start, stop in pairwise(SEQUENCE_OFFSETS)
    ]
    assert crf.decode([features], SEQUENCE_OFFSETS).tolist() == [
        label for scores in sequence_scores for label in max(scores, key=scores.get)
    ]


def reference_viterbi(crf, features):
    first_emission, *remaining_emissions = crf.weights.astype(float)[features].sum(
        axis=0
    )
    best_scores = first_emission + crf.openings
    backpointers = []
    for emission in remaining_emissions:
        candidate_scores = best_scores[:, None] + crf.transitions
        best_scores = candidate_scores.max(axis=0) + emission
        backpointers.append(candidate_scores.argmax(axis=0))
    labels = [best_scores.argmax()]
    for backpointer in reversed(backpointers):
        labels.append(backpointer[labels[-1]])
    return labels[::-1]


@pytest.mark.parametrize(
    "stickiness",
    [0, 6, 1000],
    ids=["paths merge", "paths merge late", "paths never merge"],
)
@pytest.mark.parametrize(
    "piece, batches", [(1, 1), (3, 7), (16, 2), (128, 1), (128, 700)]
)
def test_chunked_and_batched_decoding_matches_single_pass_viterbi(
    monkeypatch, stickiness, piece, batches
):
    monkeypatch.setattr("orderloom.llm.crf._PIECE_TOKENS", piece)
    # Multiples of 1/64 sum exactly, so floating-point rounding cannot affect tie-breaking.
    crf = ChainCrf(
        *(np.round(64 * weights) / 64 for weights in astuple(make_small_crf(piece)[0]))
    )
    offsets = np.array([0, 1, 300, 302, 700])
    crf.transitions[np.diag_indices(3)] = stickiness
    features = np.random.default_rng(batches).integers(6, size=(2, offsets[-1]))
    expected = [
        label
        for start, stop in pairwise(offsets)
        for label in reference_viterbi(crf, features[:, start:stop])
    ]
    assert (
        crf.decode(np.array_split(features, batches, axis=1), offsets).tolist()
        == expected
    )


def test_decode_preserves_numerical_precision_on_long_sequences():
    crf = ChainCrf(
        np.float32([[100, 100.01], [100.01, 100]]),
        np.zeros((2, 2), np.float32),
        np.zeros(2, np.float32),
    )
    features = np.random.default_rng(0).integers(2, size=(1, 100_000))
    assert (crf.decode([features], np.array([0, 100_000])) == 1 - features[0]).all()


def test_gradient_matches_finite_differences_of_negative_log_likelihood():
    (crf, features), labels = make_small_crf(7), np.concatenate(
        [np.arange(size) % 3 for size in np.diff(SEQUENCE_OFFSETS)]
    )

    def loss():
        sequences = [
            (
                score_all_labellings(crf, features[:, start:stop]),
                tuple(labels[start:stop]),
            )
            for start, stop in pairwise(SEQUENCE_OFFSETS)
        ]
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[true_labels]
            for scores, true_labels in sequences
        )

    baseline_loss = loss()
    for parameters, gradients in zip(
        (crf.weights, crf.transitions), crf.gradient(features, SEQUENCE_OFFSETS, labels)
    ):
        for index in np.ndindex(parameters.shape):
            parameters[index] += 1e-6
            assert (loss() - baseline_loss) / 1e-6 == pytest.approx(
                gradients[index], abs=1e-4
            )
            parameters[index] -= 1e-6


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.-+ ()é019",
                "255",
                "256",
                "0000",
                "1.2.",
                "@b.c",
                "4111 1111",
                "11111111",
            ]
        )
    )
)
def test_format_spans_match_reference_regexes(fragments):
    assert match_formats("".join(fragments)) == reference_format_spans(
        "".join(fragments)
    )


@pytest.mark.parametrize("unit", ["a", "7", "1 ", "+1", "a@", "1."])
def test_repetitive_input_takes_linear_time(unit):
    text = unit * 200_000 + "; kim@acme.example"
    assert ("email", len(text) - 16, len(text)) in match_formats(text)


@pytest.fixture(scope="module")
def tagger(spark, data_root):
    return fit_tagger(
        generate_synthetic_examples(
            read_corpus_table(spark, str(data_root / "sf0.001"), "documents")
        )
    )


@pytest.fixture(scope="module")
def clean_texts(spark, data_root):
    texts = values(
        read_corpus_table(spark, str(data_root / "sf0.01"), "documents").filter(
            "doc_id >= 200"
        ),
        "text",
    )
    return [text for text in texts if not re.search("@|[0-9]{2}", text)]


def test_detects_injected_pii_in_held_out_texts_with_few_false_positives(
    tagger, clean_texts, rng
):
    texts, spans = zip(
        *(inject_synthetic_value(text[:300], rng) for text in clean_texts)
    )
    expected_spans = [
        reference_format_spans(text) + injected for text, injected in zip(texts, spans)
    ]
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in zip(
                    tagger.spans(pa.array(texts)), expected_spans
                )
            ]
        )
        > 0.95
    )
    assert (
        np.mean([bool(predicted) for predicted in tagger.spans(pa.array(clean_texts))])
        < 0.005
    )


def test_redacts_pii_in_sample_letter(spark, tagger):
    letter = (
        "😀 Please write to Dr. Élise Marlowe, who lives at 42 Juniper Road and was born on 03/11/1984.\n"
        "You can call (555) 010-4477 or +44 20 7946 0000, or mail elise@acme.example from 10.0.0.7 today.\n"
        "The card 4111 1111 1111 1111 was used in Port Ellen on 12/05/2021, with version 2.1 of the app."
    )
    assert values(
        redact(find_personal_data(documents(spark, [(1, letter)]), tagger)), "text"
    ) == [
        "😀 Please write to Dr. [PERSON], who lives at [ADDRESS] and was born on [BIRTH_DATE].\n"
        "You can call [LOCAL_PHONE] or [PHONE], or mail [EMAIL] from [IP] today.\n"
        "The card [CARD] was used in Port Ellen on 12/05/2021, with version 2.1 of the app."
    ]


def test_spans_are_independent_of_batching(tagger, clean_texts, rng, monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(
            inject_synthetic_value(text[:30], rng)[0] + "\n" + text[:200]
            for text in clean_texts[:40]
        ),
    ]
    texts += ["Mr.", "Bo Li"]
    unbatched_spans = [tagger.spans(pa.array([text]))[0] for text in texts]
    monkeypatch.setattr(personal_data, "_TOKENS_AT_ONCE", 100)
    assert tagger.spans(pa.array(texts)) == unbatched_spans


def test_handles_edge_case_rows(spark, tagger):
    long_text = "and so on\n" * 100_000 + "SSN 000-12-3456"
    rows = [
        (None, "a@b.c"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "1.2.3.4@b.c"),
        (50, "1.2.3.4@b.c"),
        (51, long_text),
    ]
    result = find_personal_data(
        documents(spark, rows, spans="clash", kind="clash"), tagger
    )
    assert values(result, "doc_id", "spans") == [
        (None, [("email", 0, 5)]),
        *((n, []) for n in range(len(EDGE_CASE_TEXTS))),
        *[(50, [("email", 0, 11), ("ip", 0, 7)])] * 2,
        (51, [("account", len(long_text) - 11, len(long_text))]),
    ]
    assert values(redact(result).filter("doc_id <= 50"), "doc_id", "text") == [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "[IP]")] * 2,
    ]
    assert redact(find_personal_data(documents(spark, []), tagger)).collect() == []


def test_learns_custom_entity_type_from_table_with_edge_case_rows(spark):
    rows = [
        (f"staff badge QX{n:04d} was seen {n} times", [("badge", 12, 18)])
        for n in range(300)
    ]
    rows += [
        (None, None),
        ("", [("badge", 0, 99)]),
        ("a@b.c", [None, (None, 0, 1), ("email", 0, 5)]),
    ]
    tagger = fit_tagger(
        table(spark, f"text string, spans {SPANS_SCHEMA}", rows, kind="clash"),
        max_examples=302,
    )
    assert tagger.spans(pa.array(["lost badge ZZ9876 today"])) == [[("badge", 11, 17)]]


def test_empty_training_set_falls_back_to_format_matching(spark):
    tagger = fit_tagger(table(spark, f"text string, spans {SPANS_SCHEMA}", []))
    assert tagger.spans(pa.array(["Dr. Kim Doe, a@b.c", ""])) == [
        [("email", 13, 18)],
        [],
    ]
    assert generate_synthetic_examples(documents(spark, []), 10).count() == 10


def test_metrics_distinguish_false_negatives_from_pii_leaks(spark):
    schema = f"text string, spans {SPANS_SCHEMA}"
    text = "Kim: kim@acme.example 10.0.0.1"
    name = ("person", 0, 3)
    email = ("email", 5, 21)
    contact = ("contact", 5, 30)
    rows = [
        (text, [name, email, email]),
        (text, [contact, None, ("ip", None, 30)]),
        (None, None),
        ("", []),
    ]
    examples = table(spark, schema, [*rows, rows[0]], labelled="clash", kind="clash")
    format_only_tagger = fit_tagger(examples.limit(0))
    assert values(score_tagger(examples, format_only_tagger)) == [
        ("contact", 1, 0, 0, 0, None, 0),
        ("email", 2, 3, 2, 0, 2 / 3, 1),
        ("ip", 0, 3, 0, 0, 0, None),
        ("person", 2, 0, 0, 2, None, 0),
    ]
    assert score_tagger(examples.limit(0), format_only_tagger).isEmpty()
