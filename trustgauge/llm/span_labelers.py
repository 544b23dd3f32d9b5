"""Candidate PII span extraction, and the weak labelers that vote on the candidates.

Each span kind has a high-recall regex that generates candidates. Four labelers then vote 1 (PII), -1 (not PII) or
0 (abstain):

- `format` validates the span against its kind's strict format or checksum;
- `gazetteer` looks it up in lists of known values and known placeholders;
- `cue` checks the preceding context for a keyword that indicates its kind;
- `other_use` checks that context for a non-PII keyword, and whether the span is embedded in a longer token.

The patterns are possessive and don't start matching mid-run, so they use linear time and constant stack on any text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    concat,
    conv,
    get,
    isnotnull,
    left,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from trustgauge.functions.columns import built_once, bind_once
from trustgauge.llm.corpus import null_to_empty

LABELERS = ("format", "gazetteer", "cue", "other_use")
FEATURE_BUCKETS = 1024

_CONTEXT_CHARS = 32
_DIGIT = "digit"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Gazetteers: common email providers, card issuer prefixes, country calling codes, well-known access key
# prefixes, IBAN country codes, and common given names.
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton web yahoo"
_CARD_ISSUERS = "34 35 37 4 51 52 53 54 55 6011 62 65"
_CALLING_CODES = "1 31 32 33 34 39 41 43 44 49 52 55 61 81 86 91"
_KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk_live_ xoxb- xoxp-"
_IBAN_COUNTRY_CODES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
_GIVEN_NAMES = """
    Ahmed Alice Ana Anna Antonio Barbara Camille Carlos Carmen Charles Daniel David Elena Elizabeth Emma Fatima Hans
    Isabel James Jane Javier Jean Jennifer John José Juan Julia Klaus Laura Linda Lucas Lucía Maria Marie Mary María
    Michael Mohammed Monika Nicolas Olivia Patricia Paul Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan
    Susan Thomas Ursula Wei William
"""
# Words indicating that a capitalised word pair names a place, organisation or document.
_NON_PERSON_WORDS = """
    Avenue City College Commons Company Corporation Foundation Inc Institute Kingdom License Ltd New North Public
    Republic Reserved River Road San South States Street The United University
"""
# Context keywords indicating that the following number or code is not PII.
_NON_PII_CUES = "build checksum commit digest hash invoice isbn md5 order release revision serial sha1 sha256 sku version"


def _regex_alternation(entries: str) -> str:
    return "(?:" + "|".join(map(re.escape, entries.split())) + ")"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]+", "")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _is_valid_card_number(span: Column) -> Column:
    """Check that the span has 16 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "123456789", "246813579"))
            .otherwise(digit)
            .cast("int")
        )

    passes_luhn = (
        _array_sum(transform(split(reverse(_extract_digits(span)), ""), luhn_term)) % 10
        == 0
    )
    return when(length(_extract_digits(span)).between(16, 19), passes_luhn).otherwise(
        False
    )


def _is_valid_iban(span: Column) -> Column:
    """Validate the ISO 13616 checksum: with its first four characters moved to the end, an IBAN is 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(regexp_replace(span, " ", ""), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span.rlike(pattern)


@dataclass(frozen=True)
class SpanKind:
    """Detection rules for one kind of PII. For a `base` kind, a well-formed match is PII regardless of the votes.

    `needs` is a prefilter: if set, only texts containing that character (any digit for `_DIGIT`) are searched. Matches
    shorter than `min_length` are dropped. `known` and `placeholder` are the gazetteer regexes.
    """

    name: str
    pattern: str
    needs: str | None
    cues: str
    has_format: Callable[[Column], Column] | None = None
    known: str | None = None
    placeholder: str | None = None
    min_length: int = 1
    base: bool = False


SPAN_KINDS = (
    SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues="contact correo courriel email kontakt mail write",
        has_format=lambda span: lit(True),
        known=rf"(?i)@{_regex_alternation(_MAIL_PROVIDERS)}\.",
        placeholder=r"(?i)^(?:info|no-?reply|postmaster|support)@",
        base=True,
    ),
    SpanKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs=_DIGIT,
        cues="address adresse client host ip login",
        has_format=_regex_matcher(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        placeholder=r"^(?:0\.0\.0\.0|127\.|255\.255\.)",
        base=True,
    ),
    SpanKind(
        "card",
        r"[0-9](?:[\x20-]?+[0-9])++",
        needs=_DIGIT,
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
        has_format=_is_valid_card_number,
        known=f"^{_regex_alternation(_CARD_ISSUERS)}",
        placeholder=r"^(?:0000|1234|4111.?1111)",
        min_length=13,
        base=True,
    ),
    SpanKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="+",
        cues="call fax mobile phone tel telefon teléfono téléphone",
        has_format=lambda span: length(_extract_digits(span)).between(8, 15),
        known=rf"^\+{_regex_alternation(_CALLING_CODES)}",
        min_length=7,
        base=True,
    ),
    SpanKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][\x20.-]?)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        needs=_DIGIT,
        cues="call fax mobile phone tel telefon teléfono téléphone",
        has_format=_regex_matcher(r"^\(?[2-9][0-9]{2}[^0-9]+[2-9]"),
        placeholder=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    SpanKind(
        "national_id",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs=_DIGIT,
        cues="security ssn taxpayer",
        has_format=_regex_matcher("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
        placeholder="^123-45-6789",
    ),
    SpanKind(
        "bank_account",
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[0-9]{1,3})?+",
        needs=_DIGIT,
        cues="account bank compte cuenta iban konto",
        has_format=_is_valid_iban,
        known=f"^{_regex_alternation(_IBAN_COUNTRY_CODES)}",
        min_length=15,
    ),
    SpanKind(
        "secret",
        r"(?<![\w-])[\w-]{20,}+(?<=[0-9][\w-]{0,19})",
        needs=_DIGIT,
        cues="apikey bearer credential key password passwort secret token",
        has_format=lambda span: regexp_count(span, lit("[0-9][A-Za-z]")) >= 2,
        known=f"^{_regex_alternation(_KEY_PREFIXES)}",
        placeholder="(?i)example|xxxx",
    ),
    SpanKind(
        "name",
        r"\p{Lu}\p{Ll}++\x20\p{Lu}\p{Ll}++(?!\x20\p{Lu}\p{Ll})",
        needs=None,
        cues="dear dr frau herr madame monsieur mr mrs ms name patient prof señor señora signed",
        known=f"^{_regex_alternation(_GIVEN_NAMES)} ",
        placeholder=rf"\b{_regex_alternation(_NON_PERSON_WORDS)}\b",
    ),
)


@built_once
def candidate_spans(text: str) -> Column:
    """Return all candidate spans, ordered by kind and start. Matches of one kind are leftmost and non-overlapping.

    Each is a struct of `kind` (an index into `SPAN_KINDS`), `start` and `end` (0-based code point offsets, end
    exclusive), `base`, the `votes` of the `LABELERS`, and hashed `features`: shape, first word and preceding word.
    """
    text_col = null_to_empty(text)

    def extract_all_kinds(has_digit: Column) -> Column:
        candidate_arrays = []
        for kind_index, kind in enumerate(SPAN_KINDS):
            may_match = (
                has_digit
                if kind.needs == _DIGIT
                else text_col.contains(kind.needs or "")
            )
            candidate_arrays.append(
                when(
                    may_match, _extract_candidates(text_col, kind_index, kind)
                ).otherwise(array())
            )
        return concat(*candidate_arrays)

    return bind_once(text_col.rlike("[0-9]"), extract_all_kinds)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums in O(log n) passes. Appending to an array one element at a time would be quadratic."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return transform(
            totals,
            lambda total, index: total + coalesce(get(totals, index - stride), lit(0)),
        )

    passes = sequence(lit(0), ceil(log2(size(numbers))).cast("int"))
    return aggregate(
        transform(passes, lambda power: F.pow(2, power).cast("int")), numbers, scan_step
    )


def _extract_candidates(text: Column, kind_index: int, kind: SpanKind) -> Column:
    """Extract the candidate spans of one kind.

    Spark doesn't return match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, index: Column) -> Column:
            span = get(matches, index)
            left_context = lower(right(get(gaps, index), lit(_CONTEXT_CHARS)))
            next_char = left(get(gaps, index + 1), lit(1))
            candidate = bind_once(
                left_context,
                lambda context: _build_candidate_struct(
                    kind_index, kind, span, end, context, next_char
                ),
            )
            return when(length(span) >= kind.min_length, candidate)

        offset_deltas = transform(
            matches, lambda span, index: length(get(gaps, index)) + length(span)
        )
        return F.filter(
            transform(bind_once(offset_deltas, _prefix_sums), build_candidate),
            isnotnull,
        )

    def extract_if_matched(matches: Column) -> Column:
        candidates = bind_once(
            split(text, kind.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, candidates).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(kind.pattern), 0), extract_if_matched)


def _build_candidate_struct(
    kind_index: int,
    kind: SpanKind,
    span: Column,
    end: Column,
    left_context: Column,
    next_char: Column,
) -> Column:
    def matches_gazetteer(pattern: str | None) -> Column:
        return span.rlike(pattern) if pattern else lit(False)

    def has_cue(cues: str) -> Column:
        return left_context.rlike(rf"(?<!\p{{L}}){_regex_alternation(cues)}(?!\p{{L}})")

    has_format = kind.has_format(span) if kind.has_format else None
    is_embedded = left_context.rlike(r"[\p{L}\p{N}]\z") | next_char.rlike(
        r"[\p{L}\p{N}]"
    )
    votes = {
        "format": lit(0) if has_format is None else when(has_format, 1).otherwise(-1),
        "gazetteer": when(matches_gazetteer(kind.placeholder), -1)
        .when(matches_gazetteer(kind.known), 1)
        .otherwise(0),
        "cue": has_cue(kind.cues).cast("int"),
        "other_use": -(has_cue(_NON_PII_CUES) | is_embedded).cast("int"),
    }
    features = [
        regexp_replace(regexp_replace(span, r"\p{L}+", "a"), "[0-9]", "0"),
        regexp_extract(span, r"[\p{L}\p{N}]+", 0),
        regexp_extract(left_context, r"(\p{L}++)\P{L}*+\z", 1),
    ]
    return struct(
        lit(kind_index).alias("kind"),
        (end - length(span)).alias("start"),
        end.alias("end"),
        (has_format if kind.base else lit(False)).alias("base"),
        array(*[votes[labeler] for labeler in LABELERS]).alias("votes"),
        array(
            *[
                pmod(F.hash(lit(index), value), FEATURE_BUCKETS)
                for index, value in enumerate(features)
            ]
        ).alias("features"),
    )
