"""Tests for token format inference and secret scanning. All credentials are synthetic."""

import math
from random import Random

import pytest

from landfall.llm.automata import infer_automaton
from landfall.llm.examples.credentials import (
    generate_labelled_tokens,
    made_up_harmless,
    made_up_secrets,
)
from landfall.llm.secret_scan import (
    Formats,
    infer_formats,
    scan_secrets,
    find_document_secrets,
)
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    PROSE,
    create_documents_df,
    assign_doc_ids,
    read_document_texts,
)
from tests.raw_data import create_df

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUPFORTEST000"
LABELLED_SCHEMA = "token string, format string, is_secret boolean"


@pytest.fixture(scope="module")
def formats(spark) -> Formats:
    return infer_formats(generate_labelled_tokens(spark))


def test_state_merging_recovers_loop():
    rng = Random(0)
    automaton = infer_automaton(
        ["ab" * int(rng.expovariate(0.7)) for _ in range(2000)], []
    )
    assert len(automaton.states) == 2
    assert automaton.log_likelihood("ab" * 50) == pytest.approx(-0.7 * 51, rel=0.1)
    assert sum(
        math.exp(automaton.log_likelihood("ab" * n)) for n in range(99)
    ) == pytest.approx(1)


def test_states_with_different_suffixes_are_not_merged():
    automaton = infer_automaton(
        [f"id-{n:04}" for n in range(0, 10_000, 7)], ["0123456789"]
    )
    assert (automaton.prefix, len(automaton.states)) == ("id-", 5)
    assert automaton.log_likelihood("id-0001") > automaton.log_likelihood("id-001") + 5
    assert automaton.log_likelihood("no-0001") == -math.inf


def test_recall_and_false_positive_rate_on_held_out_tokens(formats):
    rng = Random(99)

    def compute_flagged_rate(generate_tokens) -> float:
        tokens = [token for _ in range(200) for token in generate_tokens(rng).values()]
        return sum(formats.recognize(token) is not None for token in tokens) / len(
            tokens
        )

    assert compute_flagged_rate(made_up_secrets) > 0.97
    assert compute_flagged_rate(made_up_harmless) < 0.005


def test_infers_new_format_from_labelled_examples(spark):
    rows = [
        (f"door-{n * 7919:012}", "door_code", True) for n in range(10**7, 10**8, 10**6)
    ]
    rows += [(word, "word", False) for word in PROSE.split()] + [(None, "word", False)]
    inferred_formats = infer_formats(create_df(spark, LABELLED_SCHEMA, rows))
    assert inferred_formats.recognize("door-314159265358")[0] == "door_code"
    assert inferred_formats.recognize("door-to-door-delivery") is None
    with pytest.raises(ValueError, match="both secret and harmless"):
        infer_formats(create_df(spark, LABELLED_SCHEMA, []))


def test_pattern_detection_matches_brute_force(spark, formats):
    rng = Random(0)
    fragments = [*"=: '\"\né\U0001f6eb", "Token", "API_KEY", "toKen", "ſecret"]
    fragments += ["abc", "abcdef", HEX, ACCESS]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *random_texts, HEX[1:], ACCESS[:-1], f"{HEX} " * 20_000]
    )
    scanned_df = scan_secrets(create_documents_df(spark, texts), formats)
    for text, secrets in scanned_df.select("text", "secrets").collect():
        matches = [(s.kind, s.start, s.end) for s in secrets if s.kind != "inferred"]
        assert matches == brute_force.find_secret_matches(text)


def test_redacts_secrets_and_preserves_other_text(spark, formats):
    token = made_up_secrets(Random(7))["github_token"]
    benign_text = (
        f"{PROSE} See docs/getting-started/index.html on DistributedFileSystem."
    )
    cases = {
        f'é token = "{HEX}", {ACCESS}': 'é token = "[SECRET]", [SECRET]',
        f"\U0001f6eb use {token}.": "\U0001f6eb use [SECRET].",
        benign_text: benign_text,
        None: None,
    }
    scanned_df = scan_secrets(
        create_documents_df(spark, assign_doc_ids(list(cases))), formats
    )
    assert (
        dict(collect_sorted_rows(scanned_df.select("text", "redacted_text"))) == cases
    )


def test_corpus_scan_finds_injected_secrets_without_false_positives(spark, odd_dir):
    expected = []
    for doc_id, text in read_document_texts(odd_dir).items():
        spans = brute_force.format_spans(brute_force.find_secret_matches(text))
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        expected.append((doc_id, *counts, brute_force.sha256(spans), spans, 0))
    assert_rows(find_document_secrets(spark, odd_dir), expected)
