import random
import re
from collections import Counter

from pyspark.sql import functions as F

from dimlake.llm.line_cleaning import QualityRules, clean_documents, first_failed_rule
from dimlake.llm.queries import line_quality
from tests.llm.support import (
    collect_by_id,
    documents,
    prose,
    read_corpus_rows,
    split_words,
)
from tests.support import to_multiset, physical_plan

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic web page lines mapped to the first rule they fail, or None if they pass.
LINE_CASES = {
    "A plain sentence.": None,
    'She said: "Is it?"\r': None,
    "これは文です。": None,
    " \t": None,
    "Use a | b | c to join the three commands into one pipe, as the manual says.": None,
    prose(30, 1) + " and a long line may be cut off": None,
    prose(30, 2) + " The court found the privacy policy void.": None,
    "Home | News | Contact us.": "navigation",
    "Start » Shoes » Boots": "navigation",
    "Read more...": "navigation",
    "© 2020 Someone. All Rights Reserved.": "boilerplate",
    "TOUS DROITS RÉSERVÉS.": "boilerplate",
    "A short sentence. And a tail": None,
    "A heading": "punctuation",
    "www.example.com": "punctuation",
    prose(30, 3).rstrip("."): "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "one### two$$$ three.": "punctuation",
}


def base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_each_line_fails_the_expected_rule(spark):
    lines = documents(spark, list(LINE_CASES))
    assert (
        dict(lines.select("text", first_failed_rule(F.col("text"))).collect())
        == LINE_CASES
    )


def test_empty_word_lists_match_nothing(spark):
    rules = QualityRules(navigation_labels=(), boilerplate_phrases=())
    lines = documents(spark, ["All rights reserved.", "Read more...", "..."])
    assert to_multiset(lines, first_failed_rule(F.col("text"), rules)) == Counter(
        {(None,): 3}
    )


def test_removes_failing_lines_and_rejects_documents_above_removal_threshold(spark):
    body = "a b c d e f g h i j k l m n o."
    texts = [f"Home | News | Shop\n{prose(20, 1)}\n\nAll rights reserved.\nA heading"]
    texts += [f"{body}\n{'x' * 20}", f"{body}\n{'x' * 21}"]
    actual = collect_by_id(clean_documents(documents(spark, texts)))
    assert actual[0].clean_text == prose(20, 1) + "\n"
    assert (actual[0].n_navigation_lines, actual[0].n_boilerplate_lines) == (1, 1)
    assert actual[0].n_punctuation_lines == 1
    assert actual[1].lost_share == 0.4
    assert [actual[doc_id].kept for doc_id in range(3)] == [True, True, False]


def test_base_statistics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b\n", "b\t", "😀\v", "<c>\r\n", "\n", "d\u00a0e "]
    texts = [
        "".join(rng.choices(parts[: rng.randint(2, 8)], k=k % 60)) for k in range(300)
    ]
    texts += [
        None,
        "",
        " \n ",
        "a " * 5,
        "a " * 6,
        prose(60_000, 1) + " " + prose(9_000, 1),
    ]
    texts += [f"v w x y z {prose(count, 2)} v w x y z" for count in (39, 40)]
    actual = collect_by_id(
        clean_documents(documents(spark, texts)).select("doc_id", *BASE_COLUMNS, "kept")
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id][1:-1] == base_statistics(text)
        assert not (actual[doc_id].base_failed and actual[doc_id].kept)


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs = documents(spark, [(None, prose(20, 1))] * 2)
    result = clean_documents(docs.withColumns({"kept": F.lit("old"), "rule": F.lit(5)}))
    assert to_multiset(result, "doc_id", "rule", "kept") == Counter(
        {(None, 5, True): 2}
    )
    assert clean_documents(documents(spark, [])).count() == 0


def test_query_matches_brute_force_and_labels_without_shuffle_or_python_udf(
    spark, corpus_dir
):
    result = line_quality(spark, corpus_dir)
    actual = collect_by_id(result)
    for doc in read_corpus_rows(corpus_dir, "documents"):
        assert actual[doc["doc_id"]][1:7] == base_statistics(doc["text"])
    labels = read_corpus_rows(corpus_dir, "labels")
    labels = [row for row in labels if not actual[row["doc_id"]].base_failed]
    assert sum(
        actual[row["doc_id"]].kept == row["quality"] for row in labels
    ) > 0.97 * len(labels)
    assert not re.search("Exchange|Python", physical_plan(result.filter("kept")))
