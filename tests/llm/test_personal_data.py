"""Tests for PII detection. All addresses, numbers and identifiers are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from dimlake.llm.personal_data import BootstrapConfig, find_personal_data, format_spans
from dimlake.llm.queries import personal_data_spans
from tests.llm.support import collect_by_id, documents, sha256, read_corpus_rows
from tests.support import to_multiset, frame


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(d * (i % 2 + 1), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def count_detected_identifiers(spark, texts, *args, **options):
    rows_by_id = collect_by_id(
        find_personal_data(documents(spark, texts), *args, **options)
    )
    return Counter(
        texts[doc_id][span.start : span.end]
        for doc_id, row in rows_by_id.items()
        for span in row.spans
        if span.kind == "identifier"
    )


def test_builtin_pii_types_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        " ",
        "-",
        "😀",
        "é\n",
        "1",
        "0255",
        "256",
        "1.2.3.4",
    ]
    parts += ["4111 1111-1111 1111", "+1 (555) 010-0199", "+", "(", "9.8.", "x"]
    texts = ["".join(rng.choices(parts, k=k % 14)) for k in range(1500)] + [None]
    actual = collect_by_id(
        find_personal_data(
            documents(spark, texts), settings=BootstrapConfig(iterations=1)
        )
    )
    for doc_id, text in enumerate(texts):
        expected, spans = find_reference_spans(text), list(
            map(tuple, actual[doc_id].spans)
        )
        assert spans[: len(expected)] == expected
        for kind, start, end in spans[len(expected) :]:
            assert kind == "identifier"
            assert not any(
                start < ref_end and ref_start < end
                for _, ref_start, ref_end in expected
            )


def test_scans_full_text_with_long_runs_and_many_matches(spark):
    runs = ["7" * 300_000, "a" * 300_000, "1 " * 150_000, "+1" + "(" * 300_000]
    texts = [f"{run} a@b.c" for run in runs] + [
        "x@y" + ".z" * 100_000,
        "é 1.2.3.4, " * 20_000,
    ]
    actual = collect_by_id(
        find_personal_data(
            documents(spark, texts), settings=BootstrapConfig(iterations=1)
        )
    )
    for doc_id, run in enumerate(runs):
        assert actual[doc_id].spans == [("email", len(run) + 1, len(run) + 6)]
    assert actual[4].spans == [("email", 0, len(texts[4]))]
    assert actual[5].spans == find_reference_spans(texts[5])


def test_bootstrapping_discovers_new_identifiers_from_seed_patterns(spark, either_join):
    handles = [f"user_{i}77" for i in range(10)]
    texts = [f"Please message me{i}@example.com" for i in range(200)]
    texts += [f"Please message {handle}" for handle in handles]
    texts += [f"Signed {handle}" for handle in handles] + [
        "Signed far_away9",
        "far_away9 wrote",
    ]
    texts += [f"Order model XR-{i}000" for i in range(20)] + [
        "Order model me0@example.com"
    ]

    first_iteration = Counter(handles * 2)
    assert (
        count_detected_identifiers(spark, texts, settings=BootstrapConfig(iterations=1))
        == first_iteration
    )
    assert count_detected_identifiers(spark, texts) == first_iteration + Counter(
        {"far_away9": 2}
    )


def test_custom_seeds_are_detected_and_used_to_learn_patterns(spark):
    numbers = [f"P00{i}123" for i in range(12)]
    seeds = frame(
        spark, "value string", [(number,) for number in [*numbers[:11], None]]
    )
    texts = [f"Passport {number}" for number in numbers]
    assert count_detected_identifiers(spark, texts, seeds) == Counter(numbers)


def test_duplicates_add_no_pattern_support_and_edge_case_rows_are_preserved(spark):
    rows = [(1, "Write a@b.c")] * 50 + [(None, "Write user_123"), (1, "")]
    docs = documents(spark, rows).withColumns({"spans": F.lit(1), "row": F.lit(2)})
    actual = to_multiset(
        find_personal_data(docs), "doc_id", format_spans(F.col("spans"))
    )
    assert actual == Counter({(1, "email:6:11"): 50, (None, ""): 1, (1, ""): 1})
    assert find_personal_data(documents(spark, [])).count() == 0


def test_query_matches_reference_regexes(spark, corpus_dir):
    actual = collect_by_id(personal_data_spans(spark, corpus_dir))
    for doc in read_corpus_rows(corpus_dir, "documents"):
        row, spans = actual[doc["doc_id"]], find_reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [kind for kind, _, _ in spans]
        assert row[1:6] == (
            *map(kinds.count, REFERENCE_RULES),
            sha256(serialized_spans),
        )
        assert row.spans.startswith(serialized_spans)
        assert not row.spans or re.search("[0-9@]", doc["text"])
