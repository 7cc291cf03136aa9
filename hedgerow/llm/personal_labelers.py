"""Patterns that generate candidate personal data (PII) spans, and the labelers that vote on them.

A labeler takes a candidate, a struct of ``kind, value, before, after, by_rule``, and either votes or abstains.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)


class Detector(NamedTuple):
    kind: str
    pattern: str
    #: A cheap prefilter regex. Text that does not match it cannot match ``pattern``.
    clue: str
    #: Optional validation rule. Matches that pass are always accepted and the rest are dropped. If unset, labelers vote.
    rule: Callable[[Column], Column] | None = None


class Labeler(NamedTuple):
    name: str
    vote: int
    fires: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_digits(value)), ""), luhn_term)
    return length(_digits(value)).between(13, 19) & (
        aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


# Gazetteers of common names, and of words that start or indicate capitalised phrases that are not personal names.
_GIVEN_NAMES = """
    Ahmed Alice Amina Ana Andrea Anna Antonio Bob Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma
    Fatima Francisco Hans Hiroshi Ivan James Jane Jean Jennifer John José Joseph Juan Julia Laura Li Linda Luis Lukas
    Maria Marie Mark Mary Michael Mohammed Olga Patricia Paul Peter Pierre Priya Rahul Richard Robert Sarah Sofia Sophie
    Susan Thomas Wei William Yuki
"""
_FAMILY_NAMES = """
    Ali Anderson Bernard Brown Chen Davis Doe Dubois Fernández Fischer García Garcia González Ivanov Johnson Jones Khan
    Kim Kumar Lee López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel Rodríguez Rossi Sato Schmidt Schneider
    Silva Singh Smith Suzuki Taylor Wang Weber Williams Wilson Zhang
"""
_NAME_LEADING_STOPWORDS = "A An And Ask Call Contact Dear Dr Email From Hello Hi In Meet Miss Mr Mrs Ms Prof Thanks The To With"
_INSTITUTION_WORDS = """
    Airport Avenue Bank Church City College Company Corporation County Foundation Hospital Hotel Inc Institute Island
    Lake License Ltd Museum Park Public River Road Saint San School Street University
"""
_STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
_ROLE_MAILBOXES = (
    "abuse admin contact help info no-reply noreply postmaster sales support webmaster"
)
_MAIL_DOMAINS = "ca com de edu es eu fr gov io it net nl org uk"
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
_CALLING_CODES = "1 7 31 33 34 39 41 44 49 52 55 61 81 86 91"
_CARD_ISSUER_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+"
_AT = r"\x20?[\[(]at[\])]\x20?"
_DOT = r"(?:\.|\x20?[\[(]dot[\])]\x20?)"

# The lookbehinds and possessive quantifiers in the four rule patterns do not affect what matches. They keep runtime
# linear and stack depth constant on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda _: lit(True),
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", "[0-9]", _is_ip),
    Detector("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", "[0-9]", _is_card),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "[0-9]",
        lambda value: length(_digits(value)).between(9, 15),
    ),
    Detector(
        "email",
        rf"\b[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}",
        r"[\[(]at",
    ),
    Detector(
        "phone", r"(?=[(\d])(?:\(\d{3}\)\x20?|\b\d{3}[.-])\d{3}[.-]\d{4}\b", "[0-9]"
    ),
    Detector("ssn", r"\d(?<!\w\d)\d{2}-\d{2}-\d{4}\b", "[0-9]"),
    Detector(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z]\d\d(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        "[0-9]",
    ),
    Detector("account", r"\d(?<!\w\d)(?:\d{8,18}|\d{3}(?:[\x20-]\d{4}){3})\b", "[0-9]"),
    Detector(
        "birth_date", r"\d(?<!\w\d)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})\b", "[0-9]"
    ),
    Detector(
        "address", rf"\d(?<!\w\d)\d{{0,4}}(?:\x20{_CAPITALISED}){{2,3}}\b", "[0-9]"
    ),
    Detector(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_any_of(_NAME_LEADING_STOPWORDS)}\b){_CAPITALISED}(?:\x20{_CAPITALISED}){{1,2}}(?!\p{{L}})",
        r"\x20\p{Lu}(?<=\p{Ll}..)\p{Ll}",
    ),
)

#: All kinds of personal data, with the rule-based kinds first.
KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
RULE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.rule)


def _match_by_kind(
    field: str, patterns: Mapping[str, str]
) -> Callable[[Column], Column]:
    """Build a predicate matching a candidate's ``field`` against the pattern for its kind. False for unlisted kinds."""

    def predicate(candidate: Column) -> Column:
        cases = (
            when(candidate["kind"] == kind, candidate[field].rlike(regex))
            for kind, regex in patterns.items()
        )
        return coalesce(*cases, lit(False))

    return predicate


def _cue_pattern(words: str) -> str:
    """Build a regex matching any of ``words`` followed by at most two other words before the span."""
    return rf"(?iu)\b{_any_of(words)}\W+(?:\w+\W+){{0,2}}$"


def _passes_validation(candidate: Column) -> Column:
    range_patterns = {
        "ssn": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)",
        "phone": r"^\(?[2-9]\d\d\W+[2-9]",
    }
    is_iban = (candidate["kind"] == "iban") & _is_iban(candidate["value"])
    return (
        candidate["by_rule"]
        | is_iban
        | _match_by_kind("value", range_patterns)(candidate)
    )


def _is_placeholder(candidate: Column) -> Column:
    value = candidate["value"]
    return _digits(value).rlike(r"^(?:(\d)\1{7,19}$|0?12345678)") | value.rlike(
        r"^(\p{L}++)\x20\1\b"
    )


def _is_fragment(candidate: Column) -> Column:
    return candidate["before"].rlike(r"(?:[\w/]|\d[.,-])\z") | candidate["after"].rlike(
        r"^(?:[\w/]|[.,-]\d)"
    )


_CARD_LAYOUT = r"^(?:\d{15,16}|\d{4}(?:[\x20-]\d{4}){3})$"
_STANDARD_FORMAT_PATTERNS = {
    "email": r"^[A-Za-z].{0,80}\W[A-Za-z]{2,6}$",
    "ip": r"^[1-9]\d\d?(?:\.(?:0|[1-9]\d{0,2})){3}$",
    "card": _CARD_LAYOUT,
    "account": _CARD_LAYOUT,
    "phone": r"\(\d{3}\)\x20?\d{3}-\d{4}$|^\+\d{1,3}(?:[\x20-]\d{1,8}){2,5}$",
}
_GAZETTEER_PATTERNS = {
    "name": rf"^{_any_of(_GIVEN_NAMES)}\x20|\x20{_any_of(_FAMILY_NAMES)}$",
    "address": rf"\x20{_any_of(_STREET_TYPES)}\b",
    "email": rf"(?i)\W{_any_of(_MAIL_DOMAINS)}$",
    "iban": f"^{_any_of(_IBAN_COUNTRIES)}",
    "phone": rf"^\+{_any_of(_CALLING_CODES)}",
    "card": f"^{_any_of(_CARD_ISSUER_PREFIXES)}",
}
_NON_PERSONAL_PATTERNS = {
    "name": rf"\b{_any_of(_INSTITUTION_WORDS)}\b",
    "email": rf"(?i)^{_any_of(_ROLE_MAILBOXES)}[^\w.]",
    "ip": r"^(?:0|10|127|192\.168|255)\.",
}
_CUES = {
    "name": _cue_pattern(
        "call contact dear dr frau herr madame monsieur mr mrs ms name patient prof señor señora signed"
    ),
    "email": _cue_pattern("contact correo courriel e-mail email mail reach write"),
    "phone": _cue_pattern("call cell fax mobile phone tel telefon teléfono téléphone"),
    "ip": _cue_pattern("address client from host ip"),
    "card": _cue_pattern("amex card carte karte mastercard tarjeta visa"),
    "account": _cue_pattern("account acct card compte cuenta konto passport routing"),
    "iban": _cue_pattern("account bank iban transfer"),
    "ssn": _cue_pattern("security ssn taxpayer"),
    "birth_date": _cue_pattern("birth birthday born dob geboren nacida nacido né née"),
    "address": _cue_pattern(
        "address adresse deliver dirección live lives resides ship"
    ),
}
_TECHNICAL_CUE = _cue_pattern(
    "build commit doi invoice isbn order release revision serial sku timestamp version"
)

LABELERS = (
    Labeler("regex_validation", +1, _passes_validation),
    Labeler("regex_layout", +1, _match_by_kind("value", _STANDARD_FORMAT_PATTERNS)),
    Labeler("regex_placeholder", -1, _is_placeholder),
    Labeler("gazetteer_listed", +1, _match_by_kind("value", _GAZETTEER_PATTERNS)),
    Labeler(
        "gazetteer_impersonal", -1, _match_by_kind("value", _NON_PERSONAL_PATTERNS)
    ),
    Labeler("context_cue", +1, _match_by_kind("before", _CUES)),
    Labeler(
        "context_technical",
        -1,
        lambda candidate: candidate["before"].rlike(_TECHNICAL_CUE),
    ),
    Labeler("context_fragment", -1, _is_fragment),
)
