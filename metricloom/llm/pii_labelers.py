"""PII entity kinds and the weak labelers that vote on each candidate span.

A labeler returns 1 for PII, -1 for non-PII, or 0 to abstain. No labeler is assumed to be accurate:
its reliability for each entity kind is estimated from the corpus.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.llm.columns import let

# Common given names and family names in English, Spanish, French and German.
GIVEN_NAMES = """Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel
    David Elena Elizabeth Emily Emma Hans Isabel James Jane Javier Jean Jennifer John Jorge José
    Joseph Juan Julia Klaus Laura Linda Louis Lucía Luis Maria María Marie Mary Michael Michel
    Monika Nathalie Olivia Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie
    Stefan Susan Thomas Ursula William Wolfgang"""
FAMILY_NAMES = """Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García González
    Hernández Johnson Jones López Martin Martínez Meyer Miller Moreau Müller Pérez Rodríguez
    Sánchez Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson"""
# Words that indicate a non-personal name, such as an organization, a place or a shared mailbox.
PUBLIC_TERMS = """Airport Bank City Commons Company County Foundation General Hospital Inc Institute
    License Ltd Museum National noreply postmaster Public Republic School Software States
    University webmaster"""
# Context words that precede a non-identifying number or code.
TECHNICAL_CUES = (
    "build checksum commit digest hash invoice isbn md5 order section sha256 version"
)


class EntityKind(NamedTuple):
    """Candidate pattern and labeler configuration for one entity kind.

    ``sign`` is a cheap prefilter regex: a text that fails it cannot match ``pattern``. ``known`` is
    the kind's gazetteer regex. If ``is_base``, a well-formed match is accepted without voting.
    """

    name: str
    pattern: str
    sign: str
    well_formed: Callable[[Column], Column]
    known: str
    cues: str
    is_base: bool = False


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_address(value: Column) -> Column:
    in_range = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return F.coalesce(in_range, F.lit(False))


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def apply_luhn_weight(digit: Column, index: Column) -> Column:
            doubled = F.translate(digit, "0123456789", "0246813579")
            return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), apply_luhn_weight
        )
        is_valid = (
            F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
        )
        return F.when(F.length(digits).between(12, 19), is_valid).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_mod97
        )
        == 1
    )


def _looks_random(value: Column) -> Column:
    """Return true for mixed letters and digits, false for words, and null for hex (maybe a digest)."""
    is_mixed = F.regexp_count(value, F.lit(r"\d[A-Za-z]|[A-Za-z]\d")) >= 3
    is_word_like = value.rlike("[a-z]{6}|[a-z]{3}[_-][a-z]{3}")
    return (
        F.when(value.rlike(r"^\p{XDigit}++$"), None)
        .when(is_mixed, True)
        .when(is_word_like, False)
    )


def _make_regex_validator(
    pattern: str, then: bool = True, otherwise: bool | None = False
) -> Callable[[Column], Column]:
    return lambda value: F.when(value.rlike(pattern), then).otherwise(otherwise)


_DIGIT = "[0-9]"
_CARD_CUES = "amex card carte karte kreditkarte mastercard tarjeta visa"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono telephone téléphone"
_SECRET_CUES = (
    "apikey auth authorization bearer credential key passwd password pwd secret token"
)
_NAME_CUES = "author dr frau herr madame monsieur mr mrs ms name patient prof señor señora signed"
_NEVER_MATCH = "(?!)"
# A secret cue with its assignment separator, and the remainder of a word that is not a name cue.
_SECRET_ASSIGNMENT = rf"""(?i:{_any_of(_SECRET_CUES)}["']?(?:\x20?[:=]|\x20is\x20))"""
_NO_NAME_CUE = rf"\p{{Ll}}++(?<!{_any_of(_NAME_CUES.title())})"

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs.
KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
        rf"(?i)\.{_any_of('com de edu es fr gov net org uk')}$",
        "contact correo courriel email mail write",
        is_base=True,
    ),
    EntityKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _DIGIT,
        _is_address,
        _NEVER_MATCH,
        "address client host ip login server",
        is_base=True,
    ),
    EntityKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _DIGIT,
        _is_card,
        r"^(?:4\d{3}|5[1-5]\d\d|6011)(?:[\x20-]\d{4}){3}$|^3[47]\d\d[\x20-]\d{6}[\x20-]\d{5}$",
        _CARD_CUES,
        is_base=True,
    ),
    EntityKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _DIGIT,
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        rf"^\+{_any_of('1 7 33 34 39 44 49 52 55 61 81 86 91')}\D(?:\D*+\d){{6}}",
        _PHONE_CUES,
        is_base=True,
    ),
    # A card number that the base pattern would merge with adjacent digits.
    EntityKind(
        "likely_card",
        r"\d(?<![\w.].)\d{14,15}(?!\w)",
        _DIGIT,
        _is_card,
        _NEVER_MATCH,
        _CARD_CUES,
    ),
    EntityKind(
        "local_phone",
        r"[(0-9](?<![\w+].)\d{1,4}\)?[\x20./-]\d{2,4}(?:[\x20.-]\d{2,4}){1,3}(?!\d)",
        _DIGIT,
        _make_regex_validator(
            r"^\(\d{3}\) \d{3}-\d{4}$|^\d{3}([.-])\d{3}\1\d{4}$", otherwise=None
        ),
        _NEVER_MATCH,
        _PHONE_CUES,
    ),
    EntityKind(
        "national_id",
        r"\d(?<![\w-].)\d\d-\d\d-\d{4}(?![\w-])",
        _DIGIT,
        _make_regex_validator(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
        _NEVER_MATCH,
        "insurance security ssn taxpayer",
    ),
    EntityKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        _DIGIT,
        _is_iban,
        f"^{_any_of('AT BE CH DE ES FR GB IT NL PL PT')}",
        "account compte cuenta iban konto transfer",
    ),
    EntityKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{12})(?:A[KS]IA|[A-Za-z_-]*+\d)[\w-]*+",
        r"[0-9I](?:(?<=\d)|(?<=A[KS]I)A)",
        _looks_random,
        f"^{_any_of('AIza AKIA ASIA ghp_ glpat- sk- sk_live_ xox[abp]-')}",
        _SECRET_CUES,
    ),
    # A base64-encoded secret, which the pattern above would split at every "+" and "/".
    EntityKind(
        "encoded_secret",
        r"(?<![\w.+/-])(?=[\w+/-]{20})[\w-]*+[+/](?<!:/)[\w+/-]*+=*+",
        "[+/]",
        _make_regex_validator(
            "[a-z]{8}|(?:/[a-z]{3,}+){2}", then=False, otherwise=None
        ),
        "==?$",
        _SECRET_CUES,
    ),
    # Any value assigned to a secret cue, up to the next whitespace or quote.
    EntityKind(
        "credential",
        rf"""(?<=[\x20:="'])(?<={_SECRET_ASSIGNMENT}\x20?["']?)[^\s"']{{5,}}[^\s"'.,;)]""",
        rf"[:=](?<={_SECRET_ASSIGNMENT})|(?:word|oken|cret|key) is ",
        _make_regex_validator(r"\d\p{L}|\p{L}\d|\p{Ll}\p{Lu}|[!#$%&*+@^]."),
        _NEVER_MATCH,
        _SECRET_CUES,
    ),
    EntityKind(
        "street_address",
        r"\d(?<![\w.].)\d{0,4}(?:\x20\p{Lu}\p{Ll}++){2,4}",
        _DIGIT,
        lambda value: F.lit(None).cast("boolean"),
        f" {_any_of('Ave Avenue Boulevard Court Drive Lane Rd Road Street')}$",
        "address deliver lives living resides ship",
    ),
    EntityKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.){_NO_NAME_CUE}(?:\x20\p{{Lu}}\.)?(?:\x20\p{{Lu}}{_NO_NAME_CUE})++",
        r"\p{Lu}",
        lambda value: F.when(F.regexp_count(value, F.lit(" ")) > 4, False),
        rf"(?:^| ){_any_of(GIVEN_NAMES)} | {_any_of(FAMILY_NAMES)}$",
        _NAME_CUES,
    ),
)


def _vote_format(kind: EntityKind, match: Column) -> Column:
    return F.coalesce(kind.well_formed(match["value"]).cast("int") * 2 - 1, F.lit(0))


def _vote_filler(_: EntityKind, match: Column) -> Column:
    repetition_pattern = r"^\W*+(\w)(?:\W*+\1)++$|(?:^| )(\p{L}++) \2(?: |$)"
    return -match["value"].rlike(repetition_pattern).cast("int")


def _vote_known_value(kind: EntityKind, match: Column) -> Column:
    return match["value"].rlike(kind.known).cast("int")


def _vote_public_term(_: EntityKind, match: Column) -> Column:
    return -match["value"].rlike(rf"\b{_any_of(PUBLIC_TERMS)}\b").cast("int")


def _vote_personal_cue(kind: EntityKind, match: Column) -> Column:
    return _follows_cue(match, kind.cues).cast("int")


def _vote_technical_cue(_: EntityKind, match: Column) -> Column:
    return -_follows_cue(match, TECHNICAL_CUES).cast("int")


def _vote_inside_word(_: EntityKind, match: Column) -> Column:
    return -(match["before"].rlike(r"\p{L}\z") | match["after"].rlike(r"^\p{L}")).cast(
        "int"
    )


def _follows_cue(match: Column, cues: str) -> Column:
    """Check whether a cue word precedes the match, with at most two linking words in between."""
    linking_words = _any_of("address at is me no number on to us was")
    return match["before"].rlike(
        rf"(?iu)(?<!\p{{L}}){_any_of(cues)}(?:\W++{linking_words}){{0,2}}\W++\z"
    )


# Two regex labelers, two gazetteer labelers and three context labelers.
LABELERS: dict[str, Callable[[EntityKind, Column], Column]] = {
    "format": _vote_format,
    "filler": _vote_filler,
    "known_value": _vote_known_value,
    "public_term": _vote_public_term,
    "personal_cue": _vote_personal_cue,
    "technical_cue": _vote_technical_cue,
    "inside_word": _vote_inside_word,
}

# Binary span features that no labeler uses, as (match field, regex) pairs. The final classifier
# learns their weights from confidently labeled spans.
TRAITS = {
    "is_long": ("value", "^.{12}"),
    "is_grouped": ("value", r"[\x20.-]"),
    "is_quoted": ("before", r"[\"']\z"),
    "is_assigned": ("before", r"[:=]\W*+\z"),
}


def _value_shape(match: Column) -> Column:
    """Return the span's length and word shape, collapsing letter and digit runs, e.g. "9 Aa Aa"."""
    shape = F.substring(match["value"], 1, 64)
    for pattern, replacement in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\d+", "0")):
        shape = F.regexp_replace(shape, pattern, replacement)
    return F.concat_ws(" ", F.length(match["value"]), shape)


def _word_before(match: Column) -> Column:
    return F.lower(F.regexp_extract(match["before"], r"(\p{L}++)\P{L}*+\z", 1))


def _value_prefix(match: Column) -> Column:
    return F.substring(match["value"], 1, 4)


# Open-vocabulary span features. They are hashed, and their weights are learned entirely from data.
OPEN_FEATURES: tuple[Callable[[Column], Column], ...] = (
    _word_before,
    _value_prefix,
    _value_shape,
)
