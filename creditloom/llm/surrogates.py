"""Replace personal data by keyed surrogates of the same type, with built-in functions only."""

from __future__ import annotations

import hmac
import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    element_at,
    explode,
    expr,
    left,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    row_number,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from creditloom.llm import entities
from creditloom.llm.entities import GIVEN_NAMES, GivenNames
from creditloom.operators.keys import LookupTable
from creditloom.runtime import materialize, create_metadata_df, union_all

# After this many collisions, an entity's format is taken to be full and its surrogate grows.
ATTEMPTS_PER_LENGTH = 6

# A character is replaced within its group: digits, and the vowels and consonants of a script.
_CONSONANTS = "bcdfghjklmnpqrstvwxyz"
_ALPHABETS = (
    string.digits,
    "aeiou",
    _CONSONANTS,
    "àáâäèéêëìíîïòóôöùúûü",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_HEXADECIMAL = (string.digits, "abcdef")

# For other letters: the first of sixteen consecutive letters of their script.
_SCRIPT_STARTS = {
    "Arabic": "ب",
    "Cyrillic": "а",
    "Devanagari": "क",
    "Greek": "α",
    "Han": "丰",
    "Hangul": "가",
    "Hebrew": "א",
    "Hiragana": "か",
    "Katakana": "カ",
    "Thai": "ก",
}

# Endings of names that show a gender.
_GENDERED_ENDING = (
    "(?<=..)(?:ова|ева|ина|ская|ов|ев|ин|ский|ová|ska|ski|ου|ος|ης|ας|[aаяαη])$"
)
_ENTITY_KEYS = ["kind", "value"]


def replace_personal_data(
    docs: DataFrame,
    key: str,
    given_names: GivenNames = GIVEN_NAMES,
    count_column: str | None = "n_replaced",
) -> DataFrame:
    """All rows, with surrogates in ``text`` and their number in ``count_column``, if named.

    It replaces names of persons, street, e-mail and IP addresses, phone, card, account and social
    security numbers, and secrets. A surrogate keeps the script, case and punctuation of its
    mention, check digits stay valid, and a name keeps its gender. Across the whole corpus, one
    entity has one surrogate however it is written, and no two entities have the same. Known
    given names swap among themselves; no other surrogate equals an entity of the corpus.

    Texts without personal data, null and empty ones included, are returned as they are and are
    not shuffled. Ids play no part, so they may be null or repeat. Other columns are kept, but
    an earlier count column is replaced. An empty table gives an empty one.
    """
    if not key or any(len(names) < 2 for names in given_names.values()):
        raise ValueError(
            "the key must not be empty, and each group of given names needs two"
        )
    added = [count_column] if count_column else []
    rows = docs.drop(*added).select(struct("*").alias("row"))
    text = col("row.text")
    affected = entities.has_entities(text, given_names)
    found = materialize(
        rows.where(affected).select(
            "row",
            monotonically_increasing_id().alias("row_id"),
            entities.build_name_pattern(text, given_names).alias("names"),
        )
    )
    pattern = entities.build_mention_pattern(col("names"))
    mentions = materialize(
        _explode_mentions(found, regexp_extract_all(text, pattern, 0))
    )
    table = build_surrogate_table(
        mentions.select(*_ENTITY_KEYS).distinct(), key, given_names
    )
    written = struct(
        "place", concat("lead", _format_surrogate(col("body"))).alias("text")
    )
    replacements = (
        LookupTable(table, _ENTITY_KEYS)
        .attach(mentions)
        .groupBy("row_id")
        .agg(array_sort(collect_list(written))["text"].alias("replacements"))
    )
    spliced = zip_with(
        split(text, pattern), "replacements", lambda a, b: concat_ws("", a, b)
    )
    changed = found.join(replacements.hint("merge"), "row_id").select(
        col("row").withField("text", array_join(spliced, "")).alias("row"),
        size("replacements").alias("n_replaced"),
    )
    unchanged = rows.where(~affected).withColumn("n_replaced", lit(0))
    return union_all(unchanged, changed).select(
        "row.*", *map(col("n_replaced").alias, added)
    )


def _explode_mentions(found: DataFrame, mentions: Column) -> DataFrame:
    mention, kind = col("mention"), col("kind")
    return (
        found.select("row_id", posexplode(mentions).alias("place", "mention"))
        .withColumn("kind", entities.classify_mention(mention))
        .withColumn("lead", entities.extract_prefix(mention, kind))
        .withColumn("body", substr(mention, length("lead") + 1))
        .withColumn("value", entities.canonicalize_mention(col("body"), kind))
        .drop("mention")
    )


def build_surrogate_table(
    real: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Give each distinct ``kind`` and canonical ``value`` a ``surrogate`` of its own.

    Each entity proposes a keyed candidate. A candidate that is a real value, or is taken, is
    refused; among equal ones the smallest entity wins. The losers propose again.
    """
    swaps = _build_given_name_mapping(given_names, key)
    swaps = create_metadata_df(
        real.sparkSession, swaps, "kind string, value string, surrogate string"
    )
    pending = materialize(real.join(broadcast(swaps), _ENTITY_KEYS, "left_anti"))
    reserved = pending.selectExpr("kind", "value AS surrogate")
    settled = [swaps]
    claim = Window.partitionBy("kind", "surrogate").orderBy(asc_nulls_first("value"))
    for attempt in count():
        taken = (frame.select("kind", "surrogate") for frame in (reserved, *settled))
        claims = union_all(_generate_candidates(pending, key, attempt), *taken)
        judged = claims.withColumn("won", row_number().over(claim) == 1).dropna(
            subset="value"
        )
        judged = materialize(judged)
        settled.append(judged.where("won").drop("won"))
        pending = judged.where("NOT won").select(*_ENTITY_KEYS)
        if pending.count() == 0:
            break
    return union_all(*settled)


def _build_given_name_mapping(
    given_names: GivenNames, key: str
) -> list[tuple[str, str, str]]:
    """Each name gives way to the next of its script and gender, in an order set by the key."""
    swaps = []
    for names in given_names.values():
        ring = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        swaps += [
            ("name", a.lower(), b.lower()) for a, b in zip(ring, [*ring[1:], ring[0]])
        ]
    if len({name for _, name, _ in swaps}) < len(swaps):
        raise ValueError("a given name may be listed only once")
    return swaps


def _generate_candidates(pending: DataFrame, key: str, attempt: int) -> DataFrame:
    """A candidate for each entity: its ``head`` and ``tail`` stay and its ``core`` is redrawn."""
    kind, value, seed, drawn = map(col, ("kind", "value", "seed", "drawn"))
    growth = attempt // ATTEMPTS_PER_LENGTH
    inner = sha2(concat_ws("\0", lit(key), kind, value, lit(str(attempt))), 256)
    tail = (
        when(kind == "email", regexp_extract(value, r"\.[^.]+$", 0))
        .when(kind == "name", regexp_extract(value, _GENDERED_ENDING, 0))
        .when(kind == "street", regexp_extract(value, r" \S+$", 0))
        .otherwise("")
    )
    head = expr(
        "left(value, CASE kind WHEN 'card' THEN 1 WHEN 'iban' THEN 4 ELSE 0 END)"
    )
    core = expr("substr(left(value, length(value) - length(tail)), length(head) + 1)")
    grown = concat(repeat(left(core, lit(1)), growth), core)
    is_hexadecimal = kind.isin("secret", "ipv6") & value.rlike("^[0-9a-f:-]+$")
    redrawn = when(
        is_hexadecimal, _randomize_characters(grown, seed, _HEXADECIMAL)
    ).otherwise(_randomize_characters(grown, seed, _ALPHABETS))
    surrogate = (
        when(kind == "card", _match_luhn_remainder(value, drawn))
        .when(kind == "iban", _with_iban_check_digits(drawn))
        .when(kind == "ipv4", _randomize_octets(value, seed, beyond_range=growth > 0))
        .otherwise(drawn)
    )
    keyed = sha2(concat(lit(key), inner), 256)
    # The one-row generator keeps the digest from being inlined into the per-character lambdas.
    return (
        pending.select(*_ENTITY_KEYS, head.alias("head"), tail.alias("tail"))
        .withColumn("seed", explode(array(keyed)))
        .withColumn("drawn", concat("head", redrawn, "tail"))
        .select(*_ENTITY_KEYS, surrogate.alias("surrogate"))
    )


def _extract_characters(text: Column, pattern: str = ".") -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _randomize_characters(
    text: Column, seed: Column, alphabets: Sequence[str]
) -> Column:
    """Replace each letter and digit by a keyed choice from its own group."""

    def replace(character: Column, place: Column) -> Column:
        def pick(alphabet: str) -> Column:
            choice = pmod(xxhash64(seed, place), lit(len(alphabet))).cast("int")
            return substr(lit(alphabet), choice + 1, lit(1))

        grouped = [
            when(lit(group).contains(character), pick(group)) for group in alphabets
        ]
        by_script = [
            when(
                character.rlike(rf"\p{{Is{script}}}"),
                pick("".join(chr(ord(first) + step) for step in range(16))),
            )
            for script, first in _SCRIPT_STARTS.items()
        ]
        punctuation = when(character.rlike(r"[^\p{L}\p{N}]"), character)
        return coalesce(*grouped, punctuation, *by_script, pick(_CONSONANTS))

    return array_join(transform(_extract_characters(text), replace), "")


def _randomize_octets(address: Column, seed: Column, beyond_range: bool) -> Column:
    """Octets of as many digits as before or, once those run out, of 256 to 999."""

    def replace(octet: Column, place: Column) -> Column:
        digits = lit(4) if beyond_range else length(octet)
        lowest = element_at(lit([1, 10, 100, 256]), digits)
        n_values = element_at(lit([9, 90, 155, 744]), digits)
        return (lowest + pmod(xxhash64(seed, place), n_values)).cast("string")

    return array_join(transform(split(address, r"\."), replace), ".")


def _luhn_sum(number: Column) -> Column:
    def weigh(digit: Column, place: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    weighed = transform(_extract_characters(reverse(number)), weigh)
    return aggregate(weighed, lit(0), lambda total, digit: total + digit)


def _match_luhn_remainder(original: Column, number: Column) -> Column:
    """Set the last digit so that the number passes the Luhn check just if the original does."""
    stem = left(number, length(number) - 1)
    last = pmod(_luhn_sum(original) - _luhn_sum(concat(stem, lit("0"))), lit(10))
    return concat(stem, last.cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    def append(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    remainder = aggregate(
        _extract_characters(concat(account, country, lit("00"))), lit(0), append
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _format_surrogate(body: Column) -> Column:
    """The ``surrogate`` with the case and the separators of a mention."""
    kind = col("kind")
    surrogate = col("surrogate")

    def write(old: Column, new: Column) -> Column:
        cased = when(old.rlike(r"^\p{Lu}"), upper(new)).otherwise(new)
        return concat_ws("", cased, substr(old, lit(2)))

    olds = _extract_characters(body, r"[\p{L}\p{N}][^\p{L}\p{N}]*")
    news = _extract_characters(surrogate, r"[\p{L}\p{N}]")
    from_right = reverse(zip_with(reverse(olds), reverse(news), write))
    return (
        when(kind == "ipv4", surrogate)
        .when(kind == "name", array_join(zip_with(olds, news, write), ""))
        .otherwise(array_join(from_right, ""))
    )
