"""Detect PII in text using regex-based column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    upper,
    when,
)

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES: GivenNames = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Angela Anna Barbara Camille Carmen Catherine Claire Claudia Elizabeth Emily
        Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda
        Lisa Lucía Margaret Maria Marie Mary María Monika Nancy Nathalie Olivia Patricia Priya
        Rachel Sabine Sarah Sofia Sophie Susan
        """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Andreas Andrew Antonio Brian Carlos Charles Christopher Daniel David Edward François
        George Henry Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus Luis Matthew
        Michael Miguel Mohammed Nicolas Pablo Paul Peter Philippe Pierre Rahul Richard Robert
        Stefan Steven Thomas William Wolfgang
        """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics. These are left in the text, so any gender they indicate is preserved.
_TITLE = r"(?:(?:Mrs?|Ms|Dr|Prof|Sra?|Mme)\.?|Herr|Frau|Monsieur|Madame|Señora?)"

# Self-introduction phrases that precede a name.
_INTRODUCTION = (
    "(?iu:my name is|ich heiße|mein name ist|je m['’]appelle|me llamo|меня зовут)"
)

# Street name suffixes.
_STREET_TYPE = "(?:Street|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd)"

_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu}|\p{Ll}{1,2}\p{Lu})?\p{Ll}{1,40}+(?!\p{L})"

_START, _END = r"(?<!\w)(?<!\d\.)", r"(?!\w|\.\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_MAILBOX = r"[\p{L}\p{N}._%+-]"
_LABEL = r"[\p{L}\p{N}-]{1,63}"
_KEY_PREFIX = r"(?:AKIA|gh[pousr]_|sk-|xox[abp]-)"
_AFTER_SECRET_LABEL = (
    r"""(?<=^.|(?i:token|secret|password|passwd|[_-]key|apikey)["']? ?.)"""
)
_SECRET_CHARACTER = r"(?:[\w+/-]|(?<=[\w+/-])\.(?=[\w+/-]))"
_CARD_FORMS = (r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{5}")
_HEXTET = r"\p{XDigit}{1,4}"
_IPV6_FORMS = (
    rf"(?:{_HEXTET}:){{7}}{_HEXTET}",
    r"(?=[23]\p{XDigit}{3}|(?i:f[c-e])\d)"
    rf"{_HEXTET}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}",
)
_PHONE_FORMS = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}",
    r"\+\d{8,15}",
    r"\+\d{1,3}(?=(?:[ ()-]{0,2}\d){7})(?:[ -]?\(\d{1,4}\))?(?:[ -]\d{1,8}){1,5}",
    r"0\d{2,4}[ /-]\d{3,4} ?\d{4}",
)

# Structured entity patterns by type. If several match at the same position, the first is used.
PATTERNS = {
    "email": rf"(?<!{_MAILBOX}){_MAILBOX}{{1,256}}+@(?:{_LABEL}\.){{1,8}}\p{{L}}{{2,24}}",
    "secret": rf"""[=:]{_AFTER_SECRET_LABEL} ?["']?(?=(?:(?!\d){_SECRET_CHARACTER})*+\d)"""
    rf"{_SECRET_CHARACTER}{{8,}}+(?!{_MAILBOX}*@)"
    rf"|(?<![\w-]){_KEY_PREFIX}[^\W_][\w-]{{15,}}+(?:\.[\w-]++)*+",
    "iban": rf"{_START}[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{3,7}}(?: ?\d{{1,3}})?{_END}",
    "card": rf"{_START}(?:{'|'.join(_CARD_FORMS)}){_END}",
    "ssn": rf"{_START}\d{{3}}-\d\d-\d{{4}}{_END}",
    "ipv4": rf"{_START}(?:{_OCTET}\.){{3}}{_OCTET}{_END}",
    "ipv6": rf"{_START}(?:{'|'.join(_IPV6_FORMS)}){_END}",
    "phone": rf"{_START}(?:{'|'.join(_PHONE_FORMS)}){_END}",
    "street": rf"{_START}\d{{1,5}}[A-Za-z]?(?: {_NAME_WORD}){{1,3}} {_STREET_TYPE}(?!\p{{L}})",
}
_STRUCTURED = "|".join(PATTERNS.values())
_STRUCTURED_PREFILTER = r"[0-9@=:_-]|AKIA"

# Non-identifying mention prefixes: a country code, an API key prefix or punctuation.
_PREFIX_PATTERNS = {
    "phone": r"^(?:\+(?:[17]|\d{2,3}(?=\D)|\d\d))?\D*",
    "secret": rf"^(?:{_KEY_PREFIX})?[\W_]*",
}


def has_entities(text: Column, given_names: GivenNames) -> Column:
    """Return whether the text contains any entity, or false if it is null."""
    has_structured = text.rlike(_STRUCTURED_PREFILTER) & text.rlike(_STRUCTURED)
    return coalesce(
        has_structured | text.rlike(_build_person_pattern(given_names)), lit(False)
    )


def build_name_pattern(text: Column, given_names: GivenNames) -> Column:
    """Build a regex matching each word of the person names in a text, as written or uppercased.

    A person name is detected from a title, a phrase such as "my name is", or a known given name
    followed by another capitalised word.
    """
    persons = regexp_extract_all(text, lit(_build_person_pattern(given_names)), 1)
    variants = transform(persons, lambda name: concat_ws(" ", name, upper(name)))
    words = array_distinct(
        flatten(transform(variants, lambda name: split(name, "[ -]")))
    )
    return array_join(array_append(words, "(?!)"), "|")


def build_mention_pattern(name_pattern: Column) -> Column:
    """Build a regex matching structured entities and every occurrence of the detected names."""
    return concat(
        lit(rf"{_STRUCTURED}|(?<!\p{{L}})(?:"), name_pattern, lit(r")(?!\p{L})")
    )


def classify_mention(mention: Column) -> Column:
    """Return the ``PATTERNS`` key that matches the mention, defaulting to ``name``."""
    cases = (
        when(mention.rlike(f"^(?:{pattern})$"), key)
        for key, pattern in PATTERNS.items()
    )
    return coalesce(*cases, lit("name"))


def extract_prefix(mention: Column, entity_type: Column) -> Column:
    """Extract the non-identifying prefix of a mention, which is preserved in the text."""
    prefixes = (
        when(entity_type == key, regexp_extract(mention, pattern, 0))
        for key, pattern in _PREFIX_PATTERNS.items()
    )
    return coalesce(*prefixes, regexp_extract(mention, r"^[^\p{L}\p{N}]*", 0))


def canonicalize_mention(body: Column, entity_type: Column) -> Column:
    """Return a mention's coreference key: lowercased, with separators removed from numbers."""
    is_number = entity_type.isin("iban", "card", "ssn", "phone")
    return lower(when(is_number, regexp_replace(body, r"\W", "")).otherwise(body))


def _build_person_pattern(given_names: GivenNames) -> str:
    given_pattern = "|".join(
        rf"\Q{name}\E" for names in given_names.values() for name in names
    )
    return (
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?=.\p{{Ll}}++\.? \p{{Lu}})"
        rf"(?:(?:{_TITLE} ){{1,3}}|(?=(?:{given_pattern}) {_NAME_WORD}))|(?<={_INTRODUCTION} ))"
        rf"({_NAME_WORD}(?:[ -]{_NAME_WORD}){{0,2}})"
    )
