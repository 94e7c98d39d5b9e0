"""PII detectors and weak supervision labeling functions, implemented as column expressions.

A detector proposes candidate spans of one PII type. A labeler reads a span's ``value``, ``finder``
(detector name), ``kind`` (PII type) and the context ``before`` and ``after`` it, then votes true,
false or null to abstain.

The patterns use possessive quantifiers and only start at the beginning of a run of matching
characters. This does not affect the matches, but keeps matching linear in time and constant in
stack depth on arbitrarily long words or numbers.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "secret", "address", "name")


@dataclass(frozen=True)
class RegexDetector:
    """Detector for spans matching ``pattern``, with the cheaper ``hint`` regex as a pre-filter."""

    kind: str
    pattern: str
    hint: str
    usual_layout: str


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,30}+"
_TITLE_PATTERN = r"(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.?"

# The first four are the base detectors: their matches that pass ``is_valid_match`` are base spans.
DETECTORS = {
    "email": RegexDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        r"[A-Za-z0-9][^@]{0,63}@.{1,250}\.[A-Za-z]{2,24}",
    ),
    "ip": RegexDetector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "[0-9]",
        r"[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}",
    ),
    "card": RegexDetector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
    ),
    "phone": RegexDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        r"\+[1-9](?:[ ().-]{0,2}[0-9]){7,14}",
    ),
    "spelt_email": RegexDetector(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        r"[\[(]at[\])]",
        r".{1,320}[A-Za-z]{2}",
    ),
    "national_phone": RegexDetector(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "[0-9]",
        r"\([2-9].*|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}",
    ),
    "ssn": RegexDetector(
        "ssn",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        "[0-9]",
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    ),
    "secret": RegexDetector(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{24,}+",
        "[0-9]",
        r"(?:[A-Za-z]{2,8}[_-]){0,2}[A-Za-z0-9]{24,128}",
    ),
    "address": RegexDetector(
        "address",
        rf"(?<![\w.,-])[0-9]{{1,5}}+(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}+",
        "[0-9]",
        r"[1-9][0-9]{0,3}(?: \S+){2,3}",
    ),
    "name": RegexDetector(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:{_TITLE_PATTERN}(?= )|{_CAPITALISED_WORD_PATTERN})"
        rf"(?: (?!{_TITLE_PATTERN} ){_CAPITALISED_WORD_PATTERN})++",
        r"\p{Lu}",
        rf"{_TITLE_PATTERN}(?: \S+){{1,3}}",
    ),
}


def _split_words(text: str) -> tuple[str, ...]:
    return tuple(text.split())


@dataclass(frozen=True)
class Gazetteer:
    """Lowercase word lists. The defaults are small and generic; pass larger ones for your domain."""

    given_names: tuple[str, ...] = _split_words(
        "ahmed alice ana andreas anna antonio barbara carlos carmen charles claire daniel david"
        " elena elizabeth emily emma fatima hans isabel james jane jean jennifer john jose josé"
        " juan julia klaus laura linda lucas luis maria marie mary maría michael mohammed olivia"
        " patricia paul peter pierre priya richard robert sarah sophie susan thomas wei william"
    )
    family_names: tuple[str, ...] = _split_words(
        "anderson becker bernard brown chen davis doe dubois dupont durand fernández fischer garcia"
        " garcía gonzález johnson jones khan kim lee lópez martin martínez meyer miller moreau"
        " müller nguyen patel pérez rodríguez schmidt schneider singh smith taylor wang weber"
        " williams wilson zhang"
    )
    street_words: tuple[str, ...] = _split_words(
        "ave avenue blvd boulevard court drive lane place rd road square st street terrace way"
    )
    mail_endings: tuple[str, ...] = _split_words(
        "com de edu es eu fr gov io net org uk"
    )
    # Words indicating that a capitalised phrase is not a person's name (organisation, place, date, etc.).
    impersonal_words: tuple[str, ...] = _split_words(
        "all and association bank city college commons company corporation county das der die el"
        " for foundation friday general in inc institute la le les licence license los ltd monday"
        " national new of public reserved rights saturday school states sunday the this thursday"
        " tuesday united university wednesday"
    )
    # Context keywords that precede each PII type; ``counter_cues`` precede non-PII numbers and names.
    cues: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "email": _split_words("contact correo courriel email mail write"),
            "ip": _split_words("address client host ip login"),
            "card": _split_words(
                "amex card carte credit debit karte mastercard payment tarjeta visa"
            ),
            "phone": _split_words(
                "call cell fax mobile phone tel telefon telephone teléfono téléphone"
            ),
            "ssn": _split_words("security social ssn"),
            "secret": _split_words(
                "apikey bearer credential key passwd password secret token"
            ),
            "address": _split_words(
                "address adresse dirección live lives resides ship"
            ),
            "name": _split_words(
                "author contact dear name named nom nombre patient signed sincerely"
            ),
        }
    )
    counter_cues: tuple[str, ...] = _split_words(
        "build chapter checksum commit digest hash invoice isbn order page part release section"
        " serial sha sku tracking version"
    )


# Card issuer prefixes, country calling codes and common access token prefixes.
_KNOWN_PREFIXES = {
    "card": r"4|5[1-5]|2[2-7]|3[04-8]|6[025]",
    "phone": r"\+(?:1|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
    "secret": r"AKIA|AIza|gh[opsu]_|[prs]k[_-]|xox[abp]-",
}
# Non-public IP ranges: private, loopback, link-local and multicast.
_RESERVED_IP_PATTERN = (
    r"(?:0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|2(?:2[4-9]|[3-5].))\."
)


def is_valid_match() -> Column:
    """Return whether a base detector's match passes validation, or null for other detectors."""
    value = F.col("value")
    detector_name = F.col("finder")
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(detector_name == "email", True)
        .when(
            detector_name == "ip",
            value.rlike(rf"^0*{_OCTET_PATTERN}(?:\.0*{_OCTET_PATTERN}){{3}}$"),
        )
        .when(
            (detector_name == "card") & F.length(digits).between(14, 19),
            _passes_luhn(digits),
        )
        .when(detector_name == "card", False)
        .when(detector_name == "phone", F.length(digits).between(10, 15))
    )


def build_labeler_votes(gazetteer: Gazetteer) -> dict[str, Column]:
    """Build the vote expression for each labeler, keyed by labeler name."""
    value, kind = F.col("value"), F.col("kind")
    span_words = extract_words(F.left(value, F.lit(400)))
    first_word = F.get(span_words, 0)
    last_word = F.try_element_at(span_words, F.lit(-1))
    preceding_words = F.slice(F.reverse(extract_words(F.col("before"))), 1, 4)

    def contains_any(words: Column, terms: tuple[str, ...]) -> Column:
        return F.arrays_overlap(words, F.split(F.lit(" ".join(terms)), " "))

    format_checks = {
        name: value.rlike(f"^(?:{detector.usual_layout})$")
        for name, detector in DETECTORS.items()
    }
    gazetteer_checks = {
        name: value.rlike(f"^(?:{prefix})") for name, prefix in _KNOWN_PREFIXES.items()
    } | {
        "email": contains_any(F.array(last_word), gazetteer.mail_endings),
        "address": contains_any(span_words, gazetteer.street_words),
        "name": contains_any(
            span_words, gazetteer.given_names + gazetteer.family_names
        ),
    }
    non_pii_checks = {
        "ip": value.rlike(f"^{_RESERVED_IP_PATTERN}"),
        "name": contains_any(span_words, gazetteer.impersonal_words),
    }
    cue_checks = {
        name: contains_any(preceding_words, cues)
        for name, cues in gazetteer.cues.items()
    }
    is_full_name = contains_any(span_words, gazetteer.given_names) & contains_any(
        span_words, gazetteer.family_names
    )
    is_partial_token = F.col("before").rlike(r"(?:[\w/]|[0-9][.,])\z")
    is_partial_token |= F.col("after").rlike(r"^(?:\w|[.,][0-9])")
    matches_format = _case_when("finder", format_checks)
    requires_gazetteer = kind.isin("address", "name")
    return {
        "regex_check": is_valid_match(),
        "regex_layout": F.when(matches_format | (kind != "name"), matches_format),
        "regex_title": F.when((kind == "name") & matches_format, True),
        "regex_monotony": F.when(
            (F.size(span_words) > 1) & (first_word == last_word), False
        ),
        "gazetteer_listed": F.when(_case_when("kind", gazetteer_checks), True).when(
            requires_gazetteer, False
        ),
        "gazetteer_full_name": F.when((kind == "name") & is_full_name, True),
        "gazetteer_impersonal": F.when(_case_when("kind", non_pii_checks), False),
        "context_cue": F.when(_case_when("kind", cue_checks), True).when(
            kind == "secret", False
        ),
        "context_counter_cue": F.when(
            contains_any(preceding_words, gazetteer.counter_cues), False
        ),
        "context_glued": F.when(is_partial_token, False),
    }


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _case_when(column: str, cases: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col(column) == name, expr) for name, expr in cases.items())
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0
