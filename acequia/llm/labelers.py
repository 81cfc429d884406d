"""PII kinds and the labeling functions that vote on candidate spans, all as Spark expressions.

Patterns use Java regex syntax. They are possessive and only match from the start of a character run, so
they run in linear time with little stack usage on texts of any length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given names, email TLDs, card issuer prefixes, API key prefixes, street suffixes,
# IBAN country codes, and public values that look like PII but identify no individual.
GIVEN_NAME_PATTERN = (
    "Ahmed|Alice|Ana|Andrea|Anna|Antonio|Barbara|Camille|Carlos|Carmen|Charles|Daniel|David|Elena|Elizabeth|Emily|"
    "Emma|Fatima|Francisco|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|Jessica|John|José|Joseph|Juan|Julia|Karen|"
    "Klaus|Laura|Linda|Louis|Lucía|Lukas|Manuel|Maria|María|Marie|Mary|Michael|Michel|Mohammed|Monika|Nathalie|"
    "Nicolas|Olivia|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|William"
)
EMAIL_TLD_PATTERN = "com|de|edu|es|fr|gov|io|net|org|uk"
CARD_PREFIX_PATTERN = "2[2-7]|3[47]|4|5[1-5]|6011|65"
API_KEY_PREFIX_PATTERN = "AIza|AKIA|ghp_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-"
STREET_SUFFIX_PATTERN = "Ave|Avenue|Blvd|Boulevard|Drive|Lane|Rd|Road|St|Street"
IBAN_COUNTRY_PATTERN = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE|TN"
PUBLIC_VALUE_PATTERN = (
    r"^(127\.|0\.0\.0\.0$|255\.255\.|(no-?reply|postmaster)@|\(?8(00|88)\D)"
    r"|\b(Airport|Foundation|Hospital|Inc|License|Ltd|University)\b"
)

# Context keywords: honorifics that precede a name, and words that precede a non-PII number or code.
HONORIFIC_PATTERN = (
    "Dear|Dr|Frau|Herr|Madame|Mme|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora|Sr|Sra"
)
NON_PII_CONTEXT_PATTERN = "build|checksum|commit|invoice|isbn|md5|order|part|release|serial|sha1|sha256|sku|version"
EMAIL_CONTEXT_PATTERN = "contact|correo|courriel|e-?mail|mail|write"
PHONE_CONTEXT_PATTERN = "call|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"
CONTEXT_CHARS = 40

_EMAIL_CHAR = "[A-Za-z0-9._%+-]"
_KEY_CHAR = r"[\w+/-]"
_NAME_WORD = r"\p{Lu}\p{Ll}++"


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII.

    `pattern` extracts candidates, and `is_valid` validates their format, returning null if inconclusive.
    `known` matches gazetteer entries in a candidate, and `cues` matches preceding context keywords. For
    a `base` kind, valid candidates are always treated as PII and all others are dropped.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    known: str | None
    cues: str
    base: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_valid_card(value: Column) -> Column:
    def luhn_term(char: Column, index: Column) -> Column:
        digit = char.cast("int") * (1 + index % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    digits = _extract_digits(value)
    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(13, 19), luhn_sum % 10 == 0).otherwise(False)


def _is_valid_iban(value: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (acc * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.regexp_replace(F.regexp_replace(value, " ", ""), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


def _looks_random(value: Column) -> Column:
    return F.when(
        (F.length(value) >= 20)
        & (F.regexp_count(value, F.lit("[a-z][A-Z]|[A-Z][0-9]")) >= 4),
        True,
    )


def _always_valid(_: Column) -> Column:
    return F.lit(True)


def _unknown_validity(_: Column) -> Column:
    return F.lit(None).cast("boolean")


PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_EMAIL_CHAR})){_EMAIL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        rf"(?i)\.({EMAIL_TLD_PATTERN})$",
        EMAIL_CONTEXT_PATTERN,
        base=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_valid_ip,
        None,
        "address|client|host|ip",
        base=True,
    ),
    PiiKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _is_valid_card,
        f"^({CARD_PREFIX_PATTERN})",
        "card|carte|karte|tarjeta|visa",
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        None,
        PHONE_CONTEXT_PATTERN,
        base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        lambda value: F.when(value.rlike(r"^\(?[2-9].*-"), True),
        None,
        PHONE_CONTEXT_PATTERN,
    ),
    PiiKind(
        "social_security",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
        None,
        "social security|ssn",
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?<!\w.{4})(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?\b",
        _is_valid_iban,
        f"^({IBAN_COUNTRY_PATTERN})",
        "account|compte|cuenta|iban|konto",
    ),
    PiiKind(
        "secret",
        rf"(?<!{_KEY_CHAR})(?=[A-Za-z_+/-]*+[0-9]|[A-Z]{{20}})(?=[0-9_+/-]*+[A-Za-z]){_KEY_CHAR}{{8,}}+",
        _looks_random,
        f"^({API_KEY_PREFIX_PATTERN})",
        "api_?key|bearer|contraseña|key|passwd|password|passwort|pwd|secret|token",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{HONORIFIC_PATTERN})\b){_NAME_WORD}(?: (?!(?:{HONORIFIC_PATTERN})\b){_NAME_WORD}){{1,2}}+",
        _unknown_validity,
        f"(^| )({GIVEN_NAME_PATTERN}) ",
        f"{HONORIFIC_PATTERN}|name|signed",
    ),
    PiiKind(
        "street",
        rf"[0-9](?<![\w.-].)[0-9]{{0,4}}+(?: {_NAME_WORD}){{2,3}}+",
        _unknown_validity,
        rf" ({STREET_SUFFIX_PATTERN})\b",
        "address|lives at|ship to",
    ),
)


def dispatch_by_kind(rule: Callable[[PiiKind], Column]) -> Column:
    """Evaluate `rule` for each row's PII kind, using the `kind` column as an index into `PII_KINDS`."""
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind_id, rule(kind))
            for kind_id, kind in enumerate(PII_KINDS)
        )
    )


def labeler_votes(
    value: Column, left_context: Column, is_valid: Column
) -> dict[str, Column]:
    """Return each labeler's vote on a candidate and its preceding text: 1 for PII, -1 for not PII, 0 to abstain."""

    def preceded_by(keywords: str) -> Column:
        return left_context.rlike(
            rf"(?iu)(?<!\p{{L}})({keywords})(\W+(at|id|is|me|no|number|us)){{0,2}}\W{{1,5}}$"
        )

    def vote(condition: Column, sign: int) -> Column:
        return F.when(condition, sign).otherwise(0)

    return {
        "format": vote(is_valid, 1) + vote(~is_valid, -1),
        "placeholder": vote(value.rlike(r"(?i)^(\p{L}++) \1\b|x{6}|0{8}|changeme"), -1),
        "gazetteer": vote(
            dispatch_by_kind(
                lambda kind: value.rlike(kind.known) if kind.known else F.lit(False)
            ),
            1,
        ),
        "public_value": vote(value.rlike(PUBLIC_VALUE_PATTERN), -1),
        "cue": vote(dispatch_by_kind(lambda kind: preceded_by(kind.cues)), 1),
        "impersonal_cue": vote(preceded_by(NON_PII_CONTEXT_PATTERN), -1),
    }
