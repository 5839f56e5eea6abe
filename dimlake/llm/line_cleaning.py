"""Quality rules that clean a document line by line, and reject it if too little is left.

All rules are row-level built-in expressions, so they run in one scan with no shuffle or Python UDF.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.llm.columns import WORD, Carried, let, null_to_empty, words

RULES = ("navigation", "boilerplate", "punctuation")

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "log out",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_NOISE_PATTERN = r"[#*$%&|<>!?~^=]{2,}"
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'\p{Pe}\p{Pf}\p{Pi}]*+(?:\s|$)|[。！？]"""
_MENU_SEPARATOR_PATTERN = "[|»›•·]"
_WORDS_PER_MENU_ITEM = 3
_NGRAM_SIZE = 5


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    Attributes:
        short_line: Maximum length, in characters, of a line that can be removed as boilerplate.
        max_noise_share: Maximum fraction of a line made up of symbol runs, like ``###`` or ``!!``.
        max_lost_share: Maximum fraction of a document's characters that cleaning may remove.
        min_words: Minimum number of words in a document.
        max_repeat_percent: Maximum percentage of a document's words covered by repeated 5-grams.
    """

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    short_line: int = 120
    max_noise_share: float = 0.1
    max_lost_share: float = 0.4
    min_words: int = 10
    max_repeat_percent: int = 20


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines that fail a quality rule from each ``text``, and flag the documents to keep.

    Columns added for the original text:
        n_words, word_chars, n_symbols: Counts of words, their code points, and any of ``#*$%&|<>``.
        n_dup_lines: Number of lines that contain a word and duplicate an earlier line.
        n_repeat_words: Number of words covered by 5-grams that occur more than once.
        base_failed: Whether the text is too short or too repetitive, regardless of the line rules.

    Columns added for the cleaning result:
        clean_text: The lines that pass, including blank ones, in their original order.
        n_navigation_lines, n_boilerplate_lines, n_punctuation_lines: Number of lines removed, each
            counted under the first of these rules that it fails.
        lost_share: Fraction of characters removed, excluding newlines.
        kept: Whether the document passes the base rules and is within ``max_lost_share``.

    Null text is treated as empty: all counts are 0 and it is rejected. Long texts are never
    truncated. Rows are evaluated independently, so duplicate rows get identical results and empty
    input gives empty output. Other columns pass through, unless a result column has the same name.
    """
    carried = Carried(docs)
    text = null_to_empty(carried["text"])
    # Generators are evaluated once, no matter how many downstream filters use their fields.
    result = carried.frame.select("*", F.inline(F.array(_compute_text_stats(text))))
    result = result.select("*", F.inline(F.array(_clean_lines(text, rules))))

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    result = result.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("lost_share") <= rules.max_lost_share),
        }
    )
    return carried.restore(result, *result.drop(*carried.columns).columns)


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first of ``RULES`` that a line fails, or null if it passes or is blank.

    * navigation: the line is a link label, or a menu of short items between separators.
    * boilerplate: the line is short and contains a phrase from a legal notice or banner.
    * punctuation: the line has no sentence terminator, or too much of it is symbol runs.
    """
    length = F.length(line)
    is_short = length <= rules.short_line

    n_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN))
    is_menu = (n_separators >= 2) & (
        F.size(words(line)) <= (_WORDS_PER_MENU_ITEM + 1) * n_separators
    )
    is_label = is_short & line.rlike(
        rf"(?iU)^\W*+{_build_alternation_pattern(rules.navigation_labels)}\W*+$"
    )
    is_boilerplate = is_short & line.rlike(
        rf"(?iU)\b{_build_alternation_pattern(rules.boilerplate_phrases)}\b"
    )

    has_sentence_end = line.rlike(_SENTENCE_END_PATTERN)
    is_noisy = (
        _count_matched_chars(line, _NOISE_PATTERN) > rules.max_noise_share * length
    )
    return (
        F.when(~line.rlike(WORD), None)
        .when(is_menu | is_label, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~has_sentence_end | is_noisy, "punctuation")
    )


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"), first_failed_rule(line, rules).alias("rule")
        )

    def count_failures(lines: Column, rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["rule"] == rule)).cast("long")

    def count_chars(lines: Column) -> Column:
        return F.aggregate(
            lines, F.lit(0), lambda acc, line: acc + F.length(line["text"])
        )

    def summarize(lines: Column) -> Column:
        passed = F.filter(lines, lambda line: line["rule"].isNull())
        removed = F.filter(lines, lambda line: line["rule"].isNotNull())
        return F.struct(
            F.array_join(passed["text"], "\n").alias("clean_text"),
            *(count_failures(lines, rule).alias(f"n_{rule}_lines") for rule in RULES),
            F.coalesce(
                F.try_divide(count_chars(removed), count_chars(lines)), F.lit(0.0)
            ).alias("lost_share"),
        )

    return let(F.transform(F.split(text, "\n"), classify_line), summarize)


def _compute_text_stats(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def build_stats(tokens: Column) -> Column:
        stats = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": _count_matched_chars(text, _SYMBOL_PATTERN),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": _count_repeated_ngram_words(tokens),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    return let(words(text), build_stats)


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(_NGRAM_SIZE))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_text = F.get(sorted_ngrams, i - 1)["text"]
            next_text = F.get(sorted_ngrams, i + 1)["text"]
            return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_NGRAM_SIZE)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, n: acc + n)

    def count_repeated_words(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda x, i: F.struct(x.alias("text"), i.alias("start"))
        )
        starts = let(F.sort_array(indexed), find_duplicate_starts)
        return F.when(_count_duplicates(ngrams) == 0, 0).otherwise(
            let(starts, count_covered_words)
        )

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - _NGRAM_SIZE), build_ngram
    )
    return F.when(F.size(tokens) <= _NGRAM_SIZE, 0).otherwise(
        let(ngrams, count_repeated_words)
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_matched_chars(text: Column, pattern: str) -> Column:
    return F.length(F.concat_ws("", F.regexp_extract_all(text, F.lit(pattern), 0)))


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"
