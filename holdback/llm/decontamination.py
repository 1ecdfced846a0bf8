"""Detect benchmark items in documents, including copies with different numbers, names or units.

Both sides are normalized to templates: lowercase words without punctuation, with numbers, names and units replaced
by typed placeholders (slots). The templates' n-gram windows are hash-joined. The windows matched by one occurrence
of an item must then bind its slots consistently: the item's names and units must map one-to-one to the document's.
All spellings of a unit are treated as equal. Everything runs as DataFrame operations.

Items often share boilerplate, which would join every document that contains it to all of those items. To avoid this,
an item's most common windows, as long as they cover too few words to count as contamination, are only looked up in
documents that match one of its other windows. This is prefix filtering, and it introduces no false negatives.

The template of a window that is mostly slots is not selective, so such a match is loose: it counts only if the
document also has a strict match with the item. A window that is all slots, which any table of numbers would match,
must also align with a match that shares a literal word.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    get,
    inline,
    least,
    lit,
    lower,
    md5,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from holdback.llm.sieve import apply_bloom_filter
from holdback.llm.tasks import select_documents, materialize_to_parquet, text_or_empty
from holdback.operators.skew import lookup_join, make_lookup_joiner, null_safe_join
from holdback.sources.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words, and common units of length, mass, volume, time and money. Unit words also match with an -s.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion""".split()
UNIT_WORDS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    gram kilogram ounce pound ton milliliter millilitre liter litre cup pint gallon
    second minute hour day week month year cent dollar euro percent degree""".split()
UNIT_FORMS = dict(
    entry.split("=")
    for entry in """mm=millimeter cm=centimeter km=kilometer inch=inch inches=inch foot=foot feet=foot ft=foot mph=mph
    mg=milligram kg=kilogram oz=ounce lb=pound lbs=pound ml=milliliter usd=dollar eur=euro""".split()
)
# Maps every spelling of a unit to its canonical form: singular, in American spelling.
UNITS = {
    word + suffix: re.sub("tre$", "ter", word)
    for word in UNIT_WORDS
    for suffix in ("", "s")
} | UNIT_FORMS

# Matches word separators, except for a single space or a point or comma inside a number.
_GAP = r"[^\p{L}\p{N}\p{M}](?:[^\p{L}\p{N}\p{M}]+|(?<! )(?!(?<=\d[.,])\d))"
_CAPITALISED_WORD = r" \p{Lu}\p{Ll}[^ ]*"
_NUMERAL = r" \d[^ ]*"
_ANY_NUMBER = rf"{_NUMERAL}| (?:{'|'.join(NUMBER_WORDS)})(?![^ ])"
_DOCUMENT = ["doc_id", "text_digest"]
_ITEM_TEXT = ["item_hash", "item_words"]
_PAIR = [*_DOCUMENT, "item_id", *_ITEM_TEXT]


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching windows of ``window`` words must cover ``min_words`` of the item, or ``min_share`` of it if that is
    fewer. An occurrence with more than ``max_conflicts`` inconsistent slots counts only its verbatim windows, plus
    the windows that are not mostly slots if those are consistent among themselves.
    """

    window: int = 6
    min_words: int = 13
    min_share: float = 0.8
    max_conflicts: int = 0

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("window must be positive")

    def is_met(self, matched_words: Column, item_words: Column) -> Column:
        """Return whether the matched word count reaches the contamination threshold."""
        return (matched_words >= self.min_words) | (
            matched_words / item_words >= self.min_share
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that it contains.

    ``coverage`` is the fraction of the item's words that matched, and ``changed_slots`` counts the matched words with
    a different value in the document. Duplicate rows are reported once, and null ids are preserved. Texts and items
    shorter than one window, including empty and null ones, never match, since such a match could be coincidental.
    """
    return _match_benchmark_items(docs, benchmark, rule).drop("text_digest")


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows whose text contains a benchmark item and return the rest unchanged."""
    contaminated_digests = (
        _match_benchmark_items(docs, benchmark, rule).select("text_digest").distinct()
    )
    keyed_docs = docs.select(_text_digest(text_or_empty()), struct("*").alias("row"))
    return lookup_join(
        keyed_docs, contaminated_digests, "text_digest", "left_anti"
    ).select("row.*")


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with an array of lowercase ``words`` and a parallel ``template`` array.

    Any capitalised word is treated as a name, and any word that starts with a digit as a number.
    """
    normalized = df.withColumn(
        "text", regexp_replace(concat(lit(" "), "text"), _GAP, " ")
    )
    masked_text = regexp_replace(
        regexp_replace("text", _CAPITALISED_WORD, f" {NAME}"), _NUMERAL, f" {NUMBER}"
    )

    def mask_word(word: Column) -> Column:
        placeholder = when(word.isin(NUMBER_WORDS), NUMBER).otherwise(UNIT)
        return when(word.isin(*NUMBER_WORDS, *UNITS), placeholder).otherwise(word)

    words, template = (split(trim(lower(text)), " ") for text in ("text", masked_text))
    return normalized.withColumns(
        {"words": words, "template": transform(template, mask_word)}
    ).drop("text")


def _text_digest(text: Column) -> Column:
    return unhex(md5(text)).alias("text_digest")


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    templates = with_template(select_documents(docs, _text_digest(text_or_empty())))
    doc_windows = _build_ngram_windows(templates, rule.window).select(
        *_DOCUMENT, "key", "position", "words"
    )
    item_windows = materialize(_build_benchmark_windows(benchmark, rule.window))
    doc_windows = materialize_to_parquet(
        apply_bloom_filter(doc_windows, item_windows, col("key")), "windows"
    )
    occurrences = _occurrences(
        _join_matching_windows(
            doc_windows, materialize(_flag_candidate_windows(item_windows, rule))
        )
    )

    pairs = (
        _find_matched_positions(occurrences, rule)
        .groupBy(*_PAIR)
        .agg(
            count("*").alias("matched_words"),
            count_if("changed").alias("changed_slots"),
        )
    )
    pairs = pairs.withColumn("coverage", col("matched_words") / col("item_words"))
    contaminated = pairs.filter(rule.is_met(col("matched_words"), col("item_words")))
    return contaminated.select(
        "doc_id", "text_digest", "item_id", "matched_words", "coverage", "changed_slots"
    )


def _build_ngram_windows(templates: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window and join ``key``, with its ``position`` and its slice of ``words`` and ``template``.

    Every window is keyed by its template. If that is mostly slots, the window is ``dense`` and the key ``loose``. A
    dense window also gets a strict key from its words, with numbers masked if they make up less than half of them.
    """
    # Use posexplode_outer so the optimizer does not recompute each template to check whether it is empty.
    windows = templates.select(
        "*", posexplode_outer("template").alias("position", "word")
    )
    windows = windows.filter(col("position") + window_size <= size("template"))
    slices = {
        name: F.slice(name, col("position") + 1, window_size)
        for name in ("words", "template")
    }
    num_slots = sum(
        get("template", col("position") + offset).startswith("<").cast("int")
        for offset in range(window_size)
    )
    text = concat(lit(" "), array_join(slices["words"], " "))
    masked_words = split(trim(regexp_replace(text, _ANY_NUMBER, f" {NUMBER}")), " ")
    strict_words = when(
        2 * regexp_count(text, lit(_ANY_NUMBER)) < window_size, masked_words
    ).otherwise(slices["words"])
    keys = array(
        xxhash64(slices["template"]),
        when(2 * num_slots > window_size, xxhash64(strict_words)),
    )
    windows = windows.withColumn("keys", keys).select(
        "*", posexplode_outer("keys").alias("form", "key")
    )
    is_dense = col("keys")[1].isNotNull()
    flags = {"dense": is_dense, "loose": is_dense & (col("form") == 0)}
    return (
        windows.filter(col("key").isNotNull())
        .withColumns(flags | slices)
        .drop("keys", "form")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Build each item's windows in original case and in lowercase, to match copies whose names are not capitalised."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    case_variants = explode(array("text", lower("text")))
    items = with_template(
        items.select(
            "item_id", xxhash64("text").alias("item_hash"), case_variants.alias("text")
        )
    )
    windows = _build_ngram_windows(
        items.withColumn("item_words", size("words")), window_size
    )
    renamed = windows.withColumnsRenamed(
        {"position": "item_position", "words": "expected", "template": "kinds"}
    )
    return renamed.drop("word").distinct()


def _flag_candidate_windows(
    item_windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Add a ``leads`` flag marking the windows used for candidate generation. Loose windows are always excluded.

    So are the most common strict windows, as long as they and all loose ones cover too few words to meet the rule.
    """
    item_windows = item_windows.join(
        item_windows.groupBy("key").agg(count_distinct("item_hash").alias("sharers")),
        "key",
    )
    item_windows = item_windows.withColumn(
        "sharers", when(col("loose"), math.inf).otherwise(col("sharers"))
    )
    position = explode(
        sequence("item_position", col("item_position") + rule.window - 1)
    )
    positions = (
        item_windows.withColumn("place", position)
        .groupBy(*_ITEM_TEXT, "place")
        .agg(F.max("sharers").alias("sharers"))
    )
    covered_words = row_number().over(
        Window.partitionBy(*_ITEM_TEXT).orderBy(desc("sharers"))
    )
    qualifying = positions.withColumn("covered", covered_words).filter(
        rule.is_met(col("covered"), col("item_words"))
    )
    frequency_limits = qualifying.groupBy(*_ITEM_TEXT).agg(
        F.max("sharers").alias("limit")
    )
    return item_windows.join(frequency_limits, _ITEM_TEXT).withColumn(
        "leads", ~col("loose") & (col("sharers") <= col("limit"))
    )


def _join_matching_windows(
    doc_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Join windows on ``key``, restricted to document-item pairs that share at least one ``leads`` window."""
    prefix_matches = make_lookup_joiner(item_windows.filter("leads"), "key")(
        doc_windows
    )
    candidates = prefix_matches.select(*_DOCUMENT, "item_hash").distinct()
    remaining_windows = make_lookup_joiner(
        item_windows.filter("NOT leads"), "item_hash"
    )(candidates)
    return prefix_matches.unionByName(
        null_safe_join(doc_windows, remaining_windows, [*_DOCUMENT, "key"], "inner")
    )


def _occurrences(hits: DataFrame) -> DataFrame:
    """Group matching windows by the document offset they align the item to. Group size is bounded by item length."""
    aligned = hits.select(
        *_PAIR,
        "item_position",
        "dense",
        "loose",
        (col("position") - col("item_position")).alias("origin"),
        "position",
        (col("words") == col("expected")).alias("is_verbatim"),
        posexplode(arrays_zip("kinds", "expected", "words")).alias("step", "slot"),
    )
    expected = col("slot.expected")
    actual = col("slot.words")
    word_match = struct(
        (col("item_position") + col("step")).alias("place"),
        (expected != actual).alias("changed"),
    )
    is_informative = ~col("dense") | col("is_verbatim")
    unit_map = create_map(*(lit(form) for entry in UNITS.items() for form in entry))
    is_unit = col("slot.kinds") == UNIT
    canonical_values = [
        coalesce(when(is_unit, try_element_at(unit_map, value)), value)
        for value in (expected, actual)
    ]

    def count_conflicts(condition: Column) -> Column:
        # Numbers in an item are often equal by coincidence, so they are exempt from the consistency check.
        is_constrained = condition & col("slot.kinds").isin(NAME, UNIT)
        values = struct(*canonical_values), *canonical_values
        num_bindings, *distinct_counts = (
            size(collect_set(when(is_constrained, value))) for value in values
        )
        return num_bindings - least(*distinct_counts)

    return aligned.groupBy(*_PAIR, "origin").agg(
        collect_set(word_match).alias("matched"),
        collect_set(when(is_informative, word_match)).alias("telling"),
        collect_set(when(col("is_verbatim"), word_match)).alias("verbatim"),
        count_conflicts(lit(True)).alias("conflicts"),
        count_conflicts(is_informative).alias("telling_conflicts"),
        bool_or(~col("loose") | ~col("slot.kinds").isin(NUMBER, NAME, UNIT)).alias(
            "shares_a_word"
        ),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )


def _find_matched_positions(
    occurrences: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each item position (``place``) a document matches, with ``changed`` taken from its longest occurrence."""
    # An item with a repeating pattern also matches its own copy at a shift. Dense windows must not double-count it.
    pair_window = Window.partitionBy(*_PAIR)
    best_origin = F.max(struct(size("matched"), "origin")).over(pair_window)["origin"]
    occurrences = occurrences.filter("shares_a_word").withColumn(
        "shift", F.abs(col("origin") - best_origin)
    )
    preceding_window = pair_window.orderBy(
        "first", desc("last"), "shift", "origin"
    ).rowsBetween(Window.unboundedPreceding, -1)
    occurrences = occurrences.withColumn(
        "enclosed",
        (F.max("last").over(preceding_window) >= col("last")).eqNullSafe(True),
    )
    valid_matches = (
        when(
            ~col("enclosed") & (col("conflicts") <= rule.max_conflicts), col("matched")
        )
        .when(col("telling_conflicts") <= rule.max_conflicts, col("telling"))
        .otherwise(col("verbatim"))
    )
    words = occurrences.select(
        *_PAIR, size(valid_matches).alias("extent"), inline(valid_matches)
    )
    return words.groupBy(*_PAIR, "place").agg(
        F.max(struct("extent", "changed"))["changed"].alias("changed")
    )
