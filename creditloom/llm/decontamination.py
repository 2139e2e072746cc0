"""Find benchmark items in documents, even with other numbers, names or units.

Both sides become templates, in which such values are typed placeholders. Windows of templates
are joined by hash, neighbouring matches are chained into passages, and a passage leaks an item if
it fills the item's slots consistently. Windows of almost only values would match any table of
numbers, so they count where a wordier window of their item, an anchor, has placed them. Only
built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    lower,
    max_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from creditloom.operators.keys import LookupTable
from creditloom.runtime import materialize, union_all

NAME = "<name>"
NUMBER = "<number>"
UNIT = "<unit>"
MAX_BROADCAST_BYTES = 64 << 20

# Numbers that are written as words.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion
""".split()

# Units of money, length, mass, volume, time and speed: words that take a plural s, then the rest.
_PLURALIZABLE_UNITS = """
dollar cent euro pound meter metre kilometer kilometre centimeter centimetre mile yard gram
kilogram ounce ton liter litre gallon second minute hour day week month year degree
""".split()
_OTHER_UNITS = """
$ € £ ¥ % ° percent mm cm m km inch inches foot feet ft mg g kg lb lbs oz ml l min h mph
""".split()
UNITS = [
    *_PLURALIZABLE_UNITS,
    *(f"{unit}s" for unit in _PLURALIZABLE_UNITS),
    *_OTHER_UNITS,
]

# Words that often open a sentence, where their capital letter does not make them a name.
SENTENCE_OPENERS = """
after all an and are as at before but by calculate can did do does each every find for from given
he her his how if in is it its let of on she so some suppose that the their then there these they
this to we what when where which while who why with you
""".split()

_NAME_STOPWORDS = "|".join(
    word.capitalize() for word in SENTENCE_OPENERS + NUMBER_WORDS
)
_NAME_WORD = (
    rf"(?!(?:{_NAME_STOPWORDS})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}{{1,40}}+(?!\p{{L}})"
)
_NAME = rf"{_NAME_WORD}(?: (?=\p{{Lu}}){_NAME_WORD}){{0,2}}"

# Five or more capitalised words in a row are title case, and no name.
_TITLE_CASE = r"\p{Lu}\p{L}*+(?:[ \d]++\p{Lu}\p{L}*+){4,100}"
_CAPITALISED = rf"(?=\p{{Lu}})(?<!\p{{L}})(?:({_TITLE_CASE})|({_NAME}))"
_OPEN, _CLOSE = "\x01", "\x02"

# A kana or ideograph, a word, a marked name, a number, or the sign of a unit.
_TOKENS = "|".join(
    [
        r"[\x{3040}-\x{30ff}\x{4e00}-\x{9fff}]",
        r"[\p{L}\p{M}]++",
        f"{_OPEN}[^{_OPEN}{_CLOSE}]{{1,200}}+{_CLOSE}",
        r"\p{N}+(?:[.,/:]\p{N}+){0,8}",
        r"[%°\p{Sc}]",
    ]
)
_FEWEST_WINDOW_WORDS, _FEWEST_ITEM_WORDS = 2, 3
_DOC_ITEM_KEYS = ("row_key", "doc_id", "item_key", "item_id")
_ITEM_VARIANT_KEYS = ("item_key", "spelling")


@dataclass(frozen=True)
class LeakRule:
    """What counts as a leak.

    A passage is a chain of matching windows whose alignment drifts by at most ``max_drift``
    tokens at a time. It must match ``min_share`` of the item's tokens, but at least
    ``min_tokens`` (or the whole item) and never more than ``enough_tokens``.
    """

    window: int = 6
    max_drift: int = 8
    min_share: float = 0.5
    min_tokens: int = 10
    enough_tokens: int = 13
    min_consistency: float = 0.6


def tokens(text: Column) -> Column:
    """Words, numbers and unit signs in lower case. A name is one token, between two marks."""
    marked = regexp_replace(text, _CAPITALISED, f"$1{_OPEN}$2{_CLOSE}")
    return regexp_extract_all(lower(marked), lit(_TOKENS), 0)


def mask_token(token: Column) -> Column:
    """The type of a name, number or unit; any other token stays as it is."""
    is_number = ((token < ":") & (token >= "0")) | token.isin(NUMBER_WORDS)
    return (
        when(token < _CLOSE, NAME)
        .when(is_number, NUMBER)
        .when(token.isin(UNITS), UNIT)
        .otherwise(token)
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """One row per document and item of ``benchmark`` (``item_id``, ``text``) that it leaks.

    The columns describe the best passage: ``matched_tokens`` of ``item_tokens``, the ``n_slots``
    among them, the ``changed_slots``, and their ``consistency``. A slot is consistent if the
    item's value there is always replaced by the same value and, for names, no other name is
    replaced by that value too. The ``verdict`` is ``copied`` if at most one slot or a quarter of
    them changed, and ``reparameterised`` if more did, consistently. Other passages are no leaks.

    Case and punctuation between words do not matter. Null and empty texts match nothing, nor do
    items with fewer than three ordinary words. Repeated rows give one row, null ids are reported
    as null, and an empty table on either side gives no rows.
    """
    return _detect_leaks(docs, benchmark, rule).drop("row_key")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """The rows, with all their columns, in which ``find_leaks`` finds nothing."""
    leaking = LookupTable.of_keys(_detect_leaks(docs, benchmark, rule), ["row_key"])
    return leaking.remove(
        docs.select(_build_row_key(), struct("*").alias("row"))
    ).select("row.*")


def _build_row_key() -> Column:
    return xxhash64("doc_id", "text").alias("row_key")


def _detect_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    index = materialize(_build_benchmark_index(benchmark, rule.window))
    row_bytes = 300 + 2 * octet_length(array_join("item_values", ""))
    widths, n_bytes, n_others = index.agg(
        collect_set(size("item_values")), F.sum(row_bytes), count_if(~col("is_anchor"))
    ).first()
    strategy = "broadcast" if (n_bytes or 0) <= MAX_BROADCAST_BYTES else "merge"
    tokenized = docs.select(
        _build_row_key(), "doc_id", tokens(col("text")).alias("tokens")
    )
    windows = _build_token_windows(tokenized, sorted(widths) or [rule.window])
    if n_others:
        matches = _find_anchored_matches(windows, index, strategy)
    else:
        matches = windows.join(index.hint(strategy), "window")
    return _select_best_leaks(_chain_matches(matches, rule), rule)


def _find_anchored_matches(
    windows: DataFrame, index: DataFrame, strategy: str
) -> DataFrame:
    """The matches of anchors, and those of an item's other windows in line with one of them.

    A document's window is kept once for all the other windows that it equals, and meets them
    only at the places that anchors name. So runs of numbers on both sides do not multiply.
    """
    others = index.where("NOT is_anchor").select(
        *_ITEM_VARIANT_KEYS, "window", "item_start", "item_values"
    )
    sought = union_all(index.where("is_anchor"), others.select("window").distinct())
    found = materialize(windows.join(sought.hint(strategy), "window"))
    anchors = found.where("is_anchor")
    unplaced = found.where("is_anchor IS NULL").select(
        "row_key", "start", "window", "values"
    )
    placed = (
        anchors.selectExpr(
            *_DOC_ITEM_KEYS, "spelling", "item_tokens", "start - item_start AS shift"
        )
        .distinct()
        .join(others.distinct().hint(strategy), list(_ITEM_VARIANT_KEYS))
        .withColumn("start", col("item_start") + col("shift"))
        .join(unplaced.distinct(), ["row_key", "start", "window"])
    )
    return union_all(anchors, placed.drop("shift"))


def _build_token_windows(tokenized: DataFrame, widths: list[int]) -> DataFrame:
    """Every run of each width: its ``start``, its template's hash as ``window``, its ``values``."""
    width = get(lit(widths), col("step") % len(widths))
    hashes = [
        when(col("width") > place, get("template", col("start") + place))
        for place in range(max(widths))
    ]
    template = transform("tokens", lambda token: xxhash64(mask_token(token)))
    return (
        tokenized.withColumn("template", template)
        .withColumn("step", explode(sequence(lit(0), size("template") * len(widths))))
        .withColumns(
            {"start": expr(f"CAST(step DIV {len(widths)} AS INT)"), "width": width}
        )
        .where("start + width <= size(template)")
        .select(
            *tokenized.drop("tokens").columns,
            "start",
            xxhash64(*hashes).alias("window"),
            F.slice("tokens", col("start") + 1, col("width")).alias("values"),
        )
    )


def _is_slot(token: Column) -> Column:
    return mask_token(token) != token


def _count_words(values: str) -> Column:
    return size(F.filter(values, lambda token: ~_is_slot(token)))


def _build_benchmark_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Each item is indexed as written, and in lower case for copies whose names look like words.

    Its anchors are the windows with enough ordinary words or, if it has none, its wordiest ones.
    """
    most_words = F.max(_count_words("values")).over(
        Window.partitionBy(*_ITEM_VARIANT_KEYS)
    )
    anchor_words = least(most_words, lit(_FEWEST_WINDOW_WORDS))
    spellings = array_distinct(array(tokens(col("text")), tokens(lower("text"))))
    items = (
        benchmark.select(
            "item_id",
            xxhash64("text").alias("item_key"),
            posexplode(spellings).alias("spelling", "tokens"),
        )
        .where(_count_words("tokens") >= _FEWEST_ITEM_WORDS)
        .distinct()
        .withColumn("item_tokens", size("tokens"))
    )
    return (
        _build_token_windows(
            items, list(range(min(_FEWEST_ITEM_WORDS, window), window + 1))
        )
        .where(size("values") == least("item_tokens", lit(window)))
        .withColumn("is_anchor", _count_words("values") >= anchor_words)
        .withColumnsRenamed({"start": "item_start", "values": "item_values"})
    )


def _chain_matches(matches: DataFrame, rule: LeakRule) -> DataFrame:
    """Chain matches by alignment, and keep the chains that cover enough of their item.

    A template that repeats also matches itself at other shifts, so each place of the item is
    read at one shift only: that which matches most tokens, then most of them literally. Shifts
    that match the whole item stand for their chain, each on its own. A chain is read in the
    spelling of the item that it matches best.
    """
    by_shift = Window.partitionBy(*_DOC_ITEM_KEYS).orderBy("shift")
    jumps = col("shift") - lag("shift").over(by_shift) > rule.max_drift
    places = sequence("item_start", col("item_start") + size("values") - 1)
    aligned = arrays_zip(
        places.alias("place"),
        col("item_values").alias("was"),
        col("values").alias("now"),
    )
    share = least(ceil(col("item_tokens") * rule.min_share), lit(rule.enough_tokens))
    needed = least("item_tokens", greatest(share, lit(rule.min_tokens)))
    n_literal = size(F.filter("pairs", lambda pair: pair.was == pair.now))
    fit = struct(size("pairs"), n_literal, -col("shift"))
    passage = (*_DOC_ITEM_KEYS, "chain", "whole_at")
    return (
        matches.withColumn("shift", col("start") - col("item_start"))
        .withColumn("jumps", jumps)
        .withColumn("chain", count_if("jumps").over(by_shift))
        .withColumn("pair", explode(aligned))
        .groupBy(*_DOC_ITEM_KEYS, "chain", "spelling", "item_tokens", "shift")
        .agg(collect_set("pair").alias("pairs"))
        .withColumn("whole_at", when(size("pairs") == col("item_tokens"), col("shift")))
        .withColumn(
            "n_whole",
            count("whole_at").over(Window.partitionBy(*_DOC_ITEM_KEYS, "chain")),
        )
        .where("whole_at IS NOT NULL OR n_whole = 0")
        .withColumn("fit", fit)
        .select(
            *passage, "spelling", "item_tokens", "fit", explode("pairs").alias("pair")
        )
        .groupBy(*passage, "spelling", "item_tokens", "pair.place")
        .agg(max_by("pair", "fit").alias("pair"))
        .groupBy(*passage, "spelling", "item_tokens")
        .agg(
            count("*").cast("int").alias("matched_tokens"),
            collect_set(when(_is_slot(col("pair.was")), col("pair"))).alias("slots"),
        )
        .where(col("matched_tokens") >= needed)
        .groupBy(*passage)
        .agg(
            F.max(struct("matched_tokens", "spelling", "item_tokens", "slots")).alias(
                "best"
            )
        )
        .select(*_DOC_ITEM_KEYS, "best.*")
    )


def _select_best_leaks(passages: DataFrame, rule: LeakRule) -> DataFrame:
    """Check the slots of each passage, and keep the best leak of each document and item."""

    def conflict(one: Column, other: Column) -> Column:
        split = (one.was == other.was) & (one.now != other.now)
        merged = (
            (one.was != other.was)
            & (one.now == other.now)
            & (mask_token(one.was) == NAME)
        )
        return split | merged

    torn = F.filter(
        "slots", lambda one: exists("slots", lambda other: conflict(one, other))
    )
    figures = {
        "n_slots": size("slots"),
        "changed_slots": size(F.filter("slots", lambda slot: slot.was != slot.now)),
        "consistency": 1 - size(torn) / greatest(size("slots"), lit(1)),
    }
    verdict = when(expr("changed_slots <= greatest(1, n_slots / 4)"), "copied").when(
        col("consistency") >= rule.min_consistency, "reparameterised"
    )
    return (
        passages.withColumns(figures)
        .withColumn("verdict", verdict)
        .where("verdict IS NOT NULL")
        .groupBy("row_key", "doc_id", "item_id")
        .agg(
            F.max(struct("matched_tokens", "item_tokens", *figures, "verdict")).alias(
                "best"
            )
        )
        .select("row_key", "doc_id", "item_id", "best.*")
    )
