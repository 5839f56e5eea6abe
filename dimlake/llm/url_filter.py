"""Classify URLs by site rules, falling back to blocklist term matching."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.llm.columns import Carried, null_to_empty

ALLOW, BLOCK = "allow", "block"

# Terms that on their own indicate adult, gambling or drug spam.
STRICT_TERMS = (
    "camgirls",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)

# Terms that are common in spam URLs but harmless on their own.
SOFT_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "bonus",
    "cheap",
    "dating",
    "escort",
    "free",
    "jackpot",
    "loans",
    "nude",
    "payday",
    "pills",
    "poker",
    "replica",
    "sex",
    "slots",
    "spam",
    "track",
    "webcam",
    "win",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_VERDICT_COLUMN_TYPES = {
    "rule": "string",
    "verdict": "string",
    "strict_hits": "int",
    "soft_hits": "int",
}


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, matching the path prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


@dataclass(frozen=True)
class Vocabulary:
    """Blocklist terms. One strict term or ``soft_limit`` distinct soft terms trigger a block."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Sequence[str] = SOFT_TERMS
    soft_limit: int = 2


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_hits`` and ``soft_hits`` for ``url``.

    The longest matching rule determines the verdict; ties go to the longer host, then to a block
    rule. If no rule matches, a URL is blocked if it contains a strict term or several distinct soft
    terms. A single Aho-Corasick pass finds all terms in the lowercased, percent-decoded URL. A match
    counts only if it has no adjacent letter, so ``sex`` matches ``sex24`` but not ``sussex``.

    A null URL, or one without ``://``, has an empty host and path and is classified by terms only.
    URLs are never truncated. Rows are classified independently without a shuffle, so duplicate rows
    get the same result and empty input gives empty output. Other columns pass through, unless an
    output column has the same name and replaces them.
    """

    @F.pandas_udf(", ".join(map(" ".join, _VERDICT_COLUMN_TYPES.items())))
    def classify_udf(
        batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        rule_index = _SiteRuleIndex(rules)
        term_counter = _TermCounter(vocabulary)

        def classify_url(url: str, host: str, path: str) -> tuple:
            strict_hits, soft_hits = term_counter.count(url)
            term_verdict = (
                BLOCK if strict_hits or soft_hits >= vocabulary.soft_limit else ALLOW
            )
            return (
                *(rule_index.best(host, path) or (None, term_verdict)),
                strict_hits,
                soft_hits,
            )

        for columns in batches:
            yield pd.DataFrame(
                map(classify_url, *columns), columns=list(_VERDICT_COLUMN_TYPES)
            )

    carried = Carried(pages)
    url = null_to_empty(carried["url"])
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    url_parts = {
        "host": F.translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
    }
    classified = carried.frame.withColumns(url_parts).withColumn(
        "judgement", classify_udf(url, *url_parts)
    )
    return carried.restore(
        classified.select("*", "judgement.*"), *url_parts, *_VERDICT_COLUMN_TYPES
    )


class _SiteRuleIndex:
    """Rules indexed by host, so a URL needs one lookup per domain label regardless of rule count."""

    def __init__(self, rules: Sequence[SiteRule]):
        self._by_host: dict[str, list[SiteRule]] = defaultdict(list)
        for rule in rules:
            self._by_host[rule.host.lower()].append(rule)
        self._depth = max((host.count(".") + 1 for host in self._by_host), default=0)

    def best(self, host: str, path: str) -> tuple[str, str] | None:
        """Return the name and verdict of the longest matching rule, or None if no rule matches."""
        labels = host.rsplit(".", self._depth)
        matches = [
            (
                len(domain) + len(rule.path),
                len(domain),
                domain + rule.path,
                rule.verdict,
            )
            for domain in (".".join(labels[start:]) for start in range(len(labels)))
            for rule in self._by_host.get(domain, ())
            if path.startswith(rule.path)
        ]
        return max(matches)[2:] if matches else None


class _TermCounter:
    def __init__(self, vocabulary: Vocabulary):
        self._strict = {term.lower() for term in vocabulary.strict}
        self._automaton = ahocorasick.Automaton()
        for term in self._strict | {term.lower() for term in vocabulary.soft}:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def count(self, url: str) -> tuple[int, int]:
        """Count the distinct strict and soft terms that appear in the URL as whole words."""
        if not len(self._automaton):
            return 0, 0
        text = f" {unquote(url).lower()} "
        matched_terms = {
            term
            for end_index, term in self._automaton.iter(text, 1, len(text) - 1)
            if not text[end_index - len(term)].isalpha()
            and not text[end_index + 1].isalpha()
        }
        return len(matched_terms & self._strict), len(matched_terms - self._strict)
