"""Generate candidate PII spans and extract numeric features for their format and context.

The regexes use lookbehinds and possessive quantifiers to avoid quadratic backtracking and deep
recursion on very long words or numbers.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from landfall.llm.spans import let, locate_matches

KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 32

# Context keywords that precede each PII kind or a non-PII number, and units that follow numbers.
CONTEXT_PATTERNS = {
    "email": "mail|contact|write to|reach|courriel|correo",
    "ip": r"\bip|address|host|server|client|login",
    "card": "card|visa|amex|payment|karte|carte|tarjeta",
    "phone": r"phone|\btel|call|mobil|fax|dial|\bcell",
}
NON_PII_CONTEXT_PATTERN = (
    r"order|invoice|isbn|serial|version|track|\bref|\bid\b|price|total|page|site|docs"
)
UNIT_PATTERN = r"^\s?(%|km|kg|bytes|usd|eur|people|units|[ap]m\b|utc)"


class CandidateGenerator(NamedTuple):
    """A regex for one PII kind, run only on texts that match the cheaper ``needs`` prefilter.

    A match that passes the ``proves`` validator counts as PII regardless of the model.
    """

    kind: str
    needs: str
    pattern: str
    proves: Callable[[Column], Column] = lambda value: lit(False)


def passes_luhn(digits: Column) -> Column:
    """Check that a digit string has a valid card number length and Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(
            translate(digit, "12345678", "24681357")
        )

    terms = transform(split(reverse(digits), ""), luhn_term)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term.cast("int"))
    return when(length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL_PATTERN = "[a-z0-9-]{1,63}+"
_AT_PATTERN = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT_PATTERN = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        lambda value: passes_luhn(_extract_digits(value)),
    ),
    CandidateGenerator(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    # Email addresses obfuscated against scrapers, and IPv6 addresses.
    CandidateGenerator(
        "email",
        r"(?i)\.[a-z]|dot",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}{{1,64}}+{_AT_PATTERN}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}[a-z]{_DOMAIN_LABEL_PATTERN}){{1,4}}",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    # Card numbers with dots or next to other numbers, and phone numbers without a country code.
    CandidateGenerator(
        "card", "[0-9]", "(?<![0-9])(?:[0-9]{4}[ .-]?){3}[0-9]{3,4}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<!\w)(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)",
    ),
    CandidateGenerator(
        "phone", "[0-9]", r"(?<!\w)\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,8}){2,4}(?!\w)"
    ),
)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans with ``kind``, ``start``, ``end``, ``proven`` and ``features``."""

    def run_generator(index: int, generator: CandidateGenerator) -> Column:
        def to_candidate(match: Column) -> Column:
            return struct(
                match.alias("match"),
                lit(index).alias("generator"),
                lit(generator.kind).alias("kind"),
                generator.proves(match.value).alias("proven"),
                lower(match.before)
                .rlike(CONTEXT_PATTERNS[generator.kind])
                .alias("cued"),
            )

        prefiltered = when(text.rlike(generator.needs), text).otherwise("")
        matches = let(
            prefiltered,
            lambda t: locate_matches(t, generator.pattern, CONTEXT_CHARACTERS),
        )
        return transform(matches, to_candidate)

    candidates = concat(*(run_generator(*entry) for entry in enumerate(GENERATORS)))
    return transform(
        candidates,
        lambda candidate: struct(
            candidate.kind.alias("kind"),
            candidate.match.start.alias("start"),
            candidate.match.end.alias("end"),
            candidate.proven.alias("proven"),
            _extract_features(candidate).alias("features"),
        ),
    )


def _extract_features(candidate: Column) -> Column:
    value, before, after = (
        candidate.match[name] for name in ("value", "before", "after")
    )
    count_patterns = (
        "[0-9]",
        "[A-Za-z]",
        " ",
        r"\.",
        "-",
        "/",
        ":",
        "::",
        r"[\[({]",
        r"(?i)\bdot\b",
    )
    format_patterns = (
        r"^\+",
        r"^\(?0",
        "^[3-6]",
        r"^(19|20)\d\d\D|\D(19|20)\d\d$",
        r"^\d{1,3}([ .]\d{3}){1,6}$",
        r"^[A-Za-z]++[._0-9]",
    )
    features = [
        candidate.generator,
        length(value),
        length(regexp_extract(value, "[0-9]+", 0)),
        passes_luhn(_extract_digits(value)),
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        *(value.rlike(pattern) for pattern in format_patterns),
        candidate.cued,
        lower(before).rlike(NON_PII_CONTEXT_PATTERN),
        lower(after).rlike(UNIT_PATTERN),
        before.rlike(r"([$€£#]|\w[./-]?)\z"),
        after.rlike(r"^[./-]?\w"),
    ]
    return array(*(feature.cast("double") for feature in features))
