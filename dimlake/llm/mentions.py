"""Expressions that extract personal data (PII) and identifier-like tokens, with their contexts.

The possessive quantifiers and lookbehinds do not change what matches. They keep every search
linear-time and non-recursive on long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimlake.llm.columns import let, scan

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_TOKEN_PATTERN = r"[\p{L}\p{N}]++|[^\s\p{L}\p{N}]"
_CONTEXT_CHARS = 64


@dataclass(frozen=True)
class MentionKind:
    """A kind of mention: the leftmost, non-overlapping regex matches that pass ``is_valid``."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda match: F.lit(True)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return match.rlike(rf"^(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$")


def _is_card_number(match: Column) -> Column:
    def compute_luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    digits = _extract_digits(match)
    terms = F.transform(F.split(F.reverse(digits), ""), compute_luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(digits).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


KNOWN_KINDS = (
    MentionKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    MentionKind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    MentionKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    MentionKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)

# A token of six or more characters with a digit, which a learned context pattern may flag as PII.
IDENTIFIER = MentionKind(
    "identifier",
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9][A-Za-z0-9_-]{5,}+",
)
KINDS = (*KNOWN_KINDS, IDENTIFIER)


def mentions(text: Column) -> Column:
    """Extract mentions of the known kinds, plus identifier-like tokens that overlap none of them.

    Each is a struct of ``kind`` (its index in ``KINDS``), ``start`` and ``end`` (zero-based code
    point offsets, end exclusive), ``value`` and ``contexts``. They are sorted by kind, then start.
    """
    known_mentions = F.concat(*(_find_matches(text, kind) for kind in KNOWN_KINDS))
    all_mentions = let(
        known_mentions,
        lambda spans: F.concat(
            spans, _filter_tokens_outside_spans(_find_matches(text, IDENTIFIER), spans)
        ),
    )
    return F.when(text.rlike("[0-9@]"), all_mentions).otherwise(F.array())


def is_known(mention: Column) -> Column:
    """Return whether a mention is personal data based on its format alone."""
    return mention["kind"] < len(KNOWN_KINDS)


def _find_matches(text: Column, kind: MentionKind) -> Column:
    """Find the valid mentions of one kind. Offsets are cumulative sums of match and gap lengths."""

    def build_mentions(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_mention(end: Column, i: Column) -> Column:
            candidate = F.struct(
                F.lit(KINDS.index(kind)).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                _extract_context_patterns(gaps[i], gaps[i + 1]).alias("contexts"),
            )
            return F.when(kind.is_valid(values[i]), candidate)

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        end_offsets = scan(segment_lengths, lambda a, b: a + b)
        return F.filter(
            F.transform(end_offsets, build_mention),
            lambda candidate: candidate.isNotNull(),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, kind.pattern))
        return let(F.struct(values.alias("values"), gaps.alias("gaps")), build_mentions)

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), locate_matches)


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Return a mention's lexical patterns, like ``at <>``, ``me at <>`` and ``at <> today``."""

    def tokenize(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(_CONTEXT_TOKEN_PATTERN), 0)

    def build_patterns(context: Column) -> Column:
        left_unigram = F.concat(F.get(context["left"], 0), F.lit(" <>"))
        left_bigram = F.concat(F.get(context["left"], 1), F.lit(" "), left_unigram)
        two_sided = F.concat(left_unigram, F.lit(" "), F.get(context["right"], 0))
        return F.filter(
            F.array(left_unigram, left_bigram, two_sided),
            lambda pattern: pattern.isNotNull(),
        )

    left = F.reverse(tokenize(F.substring(before, -_CONTEXT_CHARS, _CONTEXT_CHARS)))
    right = tokenize(F.substring(after, 1, _CONTEXT_CHARS))
    return let(F.struct(left.alias("left"), right.alias("right")), build_patterns)


def _filter_tokens_outside_spans(tokens: Column, spans: Column) -> Column:
    """Return the tokens that overlap no span, using a sweep line.

    A token is kept if every span that starts before its end also ends at or before its start.
    """

    def build_event(position: Column, span_end: Column, mention: Column) -> Column:
        return F.struct(
            position.alias("at"), span_end.alias("reach"), mention.alias("mention")
        )

    def sweep(events: Column) -> Column:
        def keep_if_disjoint(mention: Column, max_span_end: Column) -> Column:
            return F.when(max_span_end <= mention["start"], mention)

        disjoint = F.zip_with(
            events["mention"], scan(events["reach"], F.greatest), keep_if_disjoint
        )
        return F.filter(disjoint, lambda mention: mention.isNotNull())

    token_ends = F.transform(
        tokens, lambda token: build_event(token["end"], F.lit(0), token)
    )
    span_starts = F.transform(
        spans, lambda span: build_event(span["start"], span["end"], span)
    )
    return let(F.sort_array(F.concat(token_ends, span_starts)), sweep)
