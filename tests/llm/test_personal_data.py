"""Test PII detection rules against Python regexes and pattern bootstrapping on synthetic contexts.

All addresses, numbers and keys in this module are fake test data.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

from barograph.llm import queries
from barograph.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, table


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        ):
            digits = list(map(int, re.findall("[0-9]", match[0])))
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def collect_detected_spans(spans_df, rows) -> dict[str, str]:
    texts = dict(rows)
    spans = [
        (doc_id, span)
        for doc_id, spans in collect_rows(spans_df)
        for span in spans
        if not span["by_rule"]
    ]
    return {
        texts[doc_id][span["start"] : span["end"]]: span["kind"]
        for doc_id, span in spans
    }


def test_rule_spans_match_reference_regexes(spark):
    fragments = [
        *"0129..--  @+()_a%é🙂\n",
        "a@b.c",
        "1.2.3.4",
        "255.",
        "256",
        "0007",
        "+44 20 7946 ",
    ]
    fragments += ["4111 1111 1111 1111", "4111111111111", "x.example"]
    rng = random.Random(0)
    fuzz_rows = [(100 + i, "".join(rng.choices(fragments, k=30))) for i in range(1_500)]
    rows = [*EDGE_CASE_ROWS, *fuzz_rows, *fuzz_rows[:5], (None, "a@b.c_d@e.f")]
    actual = [
        (
            doc_id,
            [
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["by_rule"]
            ],
        )
        for doc_id, spans in collect_rows(find_personal_data(documents(spark, rows)))
    ]
    assert_rows(actual, [(doc_id, reference_spans(text)) for doc_id, text in rows])


def test_matching_scales_to_long_repetitive_texts(spark):
    texts = [
        "1" * 500_000,
        "a" * 500_000 + " @",
        "a@b" + ".c" * 200_000,
        "+1" + " 2" * 200_000,
    ]
    rows = list(enumerate([*texts, "write to a@b.example " * 20_000]))
    span_counts_df = find_personal_data(documents(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert_rows(span_counts_df, enumerate([0, 0, 1, 0, 20_000]))


def test_bootstrapping_finds_unseen_identifiers_over_two_rounds(spark, no_broadcasts):
    seeds = [f"+1 202 555 01{i:02}" for i in range(30)]
    local_numbers = [f"555-01{i:02}" for i in range(8)]
    texts = [
        f"please call me at {number}" for number in [*seeds, *local_numbers, "room-b12"]
    ]
    texts += [
        f"fax: {number}" for number in [*local_numbers, *seeds[:2], "(020) 555-0199"]
    ]
    texts += [f"order number {1_000_000 + i}" for i in range(20)]
    texts += [f"order number {seeds[0]}"] * 50
    rows = [
        (i, f"{generate_text(i, 5)} {text} {generate_text(1_000 + i, 5)}")
        for i, text in enumerate(texts)
    ]
    docs = documents(spark, rows)

    first_round = dict.fromkeys(local_numbers, "phone")
    assert (
        collect_detected_spans(
            find_personal_data(docs, bootstrap=BootstrapConfig(rounds=1)), rows
        )
        == first_round
    )
    assert collect_detected_spans(find_personal_data(docs), rows) == first_round | {
        "(020) 555-0199": "phone"
    }


def test_learned_formats_detect_adjacent_identifiers(spark):
    texts = [f"+1 (202) 555-01{i:02} or 10.0.0.{i}" for i in range(6)]
    rows = list(enumerate([*texts, "+1 (202) 555-0199 10.1.2.3 12345678"]))
    assert [kind for kind, *_ in reference_spans(rows[-1][1])] == ["ip"]
    detected = collect_detected_spans(find_personal_data(documents(spark, rows)), rows)
    assert detected == {"+1 (202) 555-0199": "phone"}


def test_bootstraps_secret_contexts_from_keys_and_labelled_passwords(spark):
    keys = ["AKIA" + suffix * 8 for suffix in ("XY", "X2", "Y3", "Z4", "W5")]
    unseen_key = "made_up_key_number_7"
    password = "c0ffee" * 3
    digest = "0A" * 20
    texts = [f"sign in with {key}" for key in [*keys, unseen_key]]
    texts += [f"password={password}", f"{password} again", f"KEY {digest}!!"]
    texts += ["password: 123456", "build=made_up_build_number_8", "ASIA and AKIAXY"]
    rows = [
        (i, f"{generate_text(i, 5)} {text} {generate_text(1_000 + i, 5)}")
        for i, text in enumerate(texts)
    ]
    detected = collect_detected_spans(find_personal_data(documents(spark, rows)), rows)
    assert detected == dict.fromkeys([*keys, unseen_key, password, digest], "secret")


def test_custom_seeds_bootstrap_new_entity_type(spark):
    rows = [
        (i, f"{generate_text(i, 3)} badge no. EMP-{i:04}, thanks") for i in range(8)
    ]
    seed_rows = [(f"EMP-{i:04}", "badge") for i in range(6)]
    seeds_df = table(spark, seed_rows, "value string, kind string")
    spans_df = find_personal_data(
        documents(spark, rows), seeds_df, BootstrapConfig(shapes={"badge": "^[A-Z]"})
    )
    assert collect_detected_spans(spans_df, rows) == {
        f"EMP-{i:04}": "badge" for i in range(8)
    }


def test_redaction_covers_overlapping_spans(spark):
    rows = [(1, "🙂 mail x@10.0.0.1, key " + "0a" * 16 + "."), (2, None), (3, "clean")]
    expected = [(1, "🙂 mail [EMAIL][IP], key [SECRET]."), (2, ""), (3, "clean")]
    assert_rows(redact(documents(spark, rows)), expected)


def test_sample_output_includes_all_rule_spans(spark, data_dir, sample):
    texts = dict(sample)
    actual = collect_rows(queries.personal_data_spans(spark, data_dir))
    assert len(actual) == len(sample)
    for doc_id, *counts, digest, reported_spans in actual:
        spans = reference_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kinds = [kind for kind, *_ in spans]
        assert counts == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(reported_spans.split(","))


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_personal_data(documents(spark, [])), [])
