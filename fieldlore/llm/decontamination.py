"""Detect benchmark items in documents, even when numbers, names or units have been substituted.

Texts are normalized to *templates*: lowercase tokens with typed placeholders (slots) for numbers,
units and names. Document and benchmark template windows are then joined on their hashes. An item's
windows that match at the same offset form a *run*, which counts only if its slot values are
consistent: values in the item must map one-to-one to values in the document.

Names are detected by capitalization. That fails for copies whose case was changed, so every text
also has a template with names left unmasked. Only Spark built-in functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from fieldlore.llm.columns import index_array
from fieldlore.llm.corpus import KEY, with_document_key, text_or_empty
from fieldlore.operators.joins import lookup_join
from fieldlore.scratch import materialize, write_snapshot

WINDOW_TOKENS = 8
# Shorter items occur in ordinary text by chance.
MIN_ITEM_TOKENS = 5
# A window with fewer fixed (non-slot) words would match any numeric table, so it must match
# verbatim. A run needs a window in which at least half of the tokens are fixed words.
MIN_FIXED_WORDS = 2
# An item has leaked if this many of its tokens match, or this fraction for shorter items.
LEAK_TOKENS, LEAK_SHARE = 13, 0.8
# Numbers and units may coincide by chance, so only this fraction of values must map one-to-one.
MIN_CONSISTENCY = 0.75
# Broadcast the benchmark windows up to this size. Above it, use a shuffle join.
BROADCAST_BYTES = 256 << 20

# Number words, which are treated like numerals, and common units of measurement and currency.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
UNITS = """mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch inches
    foot feet yard yards mile miles mg kg gram grams kilogram kilograms ounce ounces oz lb lbs pound
    pounds ton tons ml liter liters litre litres gallon gallons cup cups second seconds minute
    minutes hour hours day days week weeks month months year years mph kph degree degrees percent
    dollar dollars cent cents euro euros $ € £ ¥ % °""".split()

# A template is an array of word hashes, with these codes for placeholders.
_SLOT_KINDS = NUMBER, UNIT, NAME = 1, 2, 3
# Chinese and Japanese are written without spaces, so each of their characters is a token.
_TOKEN = r"[\x{3040}-\x{9FFF}]|\p{L}++(?:\p{M}\p{L}*+)*+|\d++(?:[.,]\d++)*+|[$€£¥%°]"


def _build_templates(texts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each text's ``tokens``, with its two templates concatenated in ``template``."""

    def is_one_of(code: Column, words: list[str]) -> Column:
        return code.isin([xxhash64(lit(word)) for word in words])

    def mask_quantity(token: Column, code: Column) -> Column:
        is_number = ((token < ":") & (token >= "0")) | is_one_of(code, NUMBER_WORDS)
        return (
            when(is_number, NUMBER).when(is_one_of(code, UNITS), UNIT).otherwise(code)
        )

    def mask_name(token: Column, code: Column) -> Column:
        starts_lowercase = (token >= "a") & (token < "{")
        is_name = (
            ~starts_lowercase & ~code.isin(NUMBER, UNIT) & token.rlike(r"^\p{Lu}\p{Ll}")
        )
        return when(is_name, NAME).otherwise(code)

    # Uppercasing turns ß into SS, which lowercasing does not reverse.
    tokens = regexp_extract_all(regexp_replace("text", "ß", "ss"), lit(_TOKEN), 0)
    token_hashes = transform("tokens", lambda token: xxhash64(lower(token)))
    return (
        texts.select(*key, tokens.alias("tokens"))
        .withColumn("plain", zip_with("tokens", token_hashes, mask_quantity))
        .withColumn("template", concat("plain", zip_with("tokens", "plain", mask_name)))
        .drop("plain")
    )


def _hash_windows(templates: DataFrame, width: Column) -> DataFrame:
    """Explode both templates into ``window`` hashes, with ``start`` and token offset ``at``."""
    start = col("start")
    num_tokens = size("tokens")
    window_codes = [
        when(col("width") > offset, get("template", start + offset))
        for offset in range(WINDOW_TOKENS)
    ]
    return (
        templates.withColumn("starts", index_array(size("template")))
        .withColumn("width", width)
        .withColumn("start", explode_outer("starts"))
        .withColumn("at", when(start < num_tokens, start).otherwise(start - num_tokens))
        .where(col("at") + col("width") <= num_tokens)
        .withColumn("window", xxhash64(*window_codes))
    )


def _window_tokens() -> Column:
    return F.slice("tokens", col("at") + 1, col("width"))


def _lowercase_tokens(tokens: Column) -> Column:
    return split(lower(array_join(tokens, " ")), " ")


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Return the windows of all benchmark items, with the non-slot word count in ``fixed``."""
    key = ["item_id", "item_version"]
    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    templates = _build_templates(items.withColumn("item_version", F.hash("text")), key)
    width = greatest(least(size("tokens"), lit(WINDOW_TOKENS)), lit(MIN_ITEM_TOKENS))
    num_slots = size(F.filter("kinds", lambda kind: kind.isin(*_SLOT_KINDS)))
    return (
        _hash_windows(templates, width)
        .select(
            *key,
            "window",
            size("tokens").alias("item_tokens"),
            col("at").alias("item_at"),
            _lowercase_tokens(_window_tokens()).alias("item_words"),
            F.slice("template", col("start") + 1, col("width")).alias("kinds"),
        )
        .withColumn("fixed", size("kinds") - num_slots)
        .where((col("fixed") >= MIN_FIXED_WORDS) | ~array_contains("kinds", NAME))
        .distinct()
    )


def _slot_consistency(slot_pairs: Column) -> Column:
    """Score how close the distinct (item, document) value pairs are to a one-to-one mapping."""
    num_item_values, num_doc_values = (
        size(array_distinct(slot_pairs[field])) for field in ("item_words", "words")
    )
    return coalesce(
        try_divide(least(num_item_values, num_doc_values), size(slot_pairs)), lit(1.0)
    )


def _collect_distinct_elements(arrays: Column) -> Column:
    """Aggregate an array column into a single array of its distinct elements."""
    return array_distinct(flatten(collect_set(arrays)))


def _join_benchmark_windows(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Join document and benchmark windows on their hash, adding the document's ``words``."""
    index = write_snapshot(
        _benchmark_windows(benchmark),
        widths=collect_set(size("kinds")),
        bytes=F.sum(octet_length(array_join("item_words", "")) + 400),
    )
    widths = sorted(index.metrics["widths"]) or [WINDOW_TOKENS]
    width = explode(lit(widths)) if len(widths) > 1 else lit(widths[0])
    windows = _hash_windows(_build_templates(with_document_key(docs), KEY), width)
    if (index.metrics["bytes"] or 0) <= BROADCAST_BYTES:
        matches = windows.join(broadcast(index.rows), "window").withColumn(
            "words", _window_tokens()
        )
    else:
        matches = windows.withColumn("words", _window_tokens()).join(
            index.rows, "window"
        )
    return matches.withColumn("words", _lowercase_tokens(col("words")))


def find_benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per document and leaked item, with the ``KEY``, ``item_id`` and ``coverage``.

    ``reparameterised`` is true if the match relies on a slot value that differs from the item's.
    """
    is_verbatim = col("words") == col("item_words")
    matches = _join_benchmark_windows(docs, benchmark)
    matches = matches.where((col("fixed") >= MIN_FIXED_WORDS) | is_verbatim)

    item_cols = ["item_id", "item_version", "item_tokens"]
    covered_positions = sequence("item_at", col("item_at") + size("kinds") - 1)
    slot_pairs = F.filter(
        arrays_zip("kinds", "item_words", "words"),
        lambda slot: slot.kinds.isin(*_SLOT_KINDS),
    )
    runs = matches.groupBy(*KEY, *item_cols, col("at") - col("item_at")).agg(
        _collect_distinct_elements(covered_positions).alias("covered"),
        _collect_distinct_elements(when(is_verbatim, covered_positions)).alias(
            "verbatim"
        ),
        _collect_distinct_elements(slot_pairs).alias("fillings"),
        bool_or(2 * col("fixed") >= size("kinds")).alias("is_distinctive"),
    )
    name_pairs = F.filter("fillings", lambda slot: slot.kinds == NAME)
    is_consistent = (
        col("is_distinctive")
        & (_slot_consistency(name_pairs) == 1)
        & (_slot_consistency(col("fillings")) >= MIN_CONSISTENCY)
    )
    accepted_positions = when(is_consistent, col("covered")).otherwise(col("verbatim"))
    return (
        runs.groupBy(*KEY, *item_cols)
        .agg(
            size(_collect_distinct_elements(accepted_positions)).alias("matched"),
            size(_collect_distinct_elements(col("verbatim"))).alias("unchanged"),
        )
        .where(f"matched >= least({LEAK_TOKENS}, {LEAK_SHARE} * item_tokens)")
        .selectExpr(
            *KEY,
            "item_id",
            "matched / item_tokens AS coverage",
            "matched > unchanged AS reparameterised",
        )
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Report ``doc_id``, ``contaminated``, ``item_ids``, ``coverage`` and ``reparameterised``.

    ``benchmark`` needs ``item_id`` and ``text`` columns. All leaked items are listed in ascending
    order, including those with duplicate text, and ``coverage`` is the highest matched fraction of
    any item. Null or empty texts on either side and an empty benchmark produce no matches; long
    texts are not truncated. An item with a null id counts as contamination but is not listed. Null
    document ids and duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    leaks_by_doc = find_benchmark_matches(docs, benchmark).groupBy(*KEY)
    leak_summary = leaks_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.max("reparameterised").alias("reparameterised"),
    )
    return lookup_join(
        with_document_key(docs).select(*KEY), leak_summary, KEY
    ).selectExpr(
        "doc_id",
        "coverage IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(coverage, 0) AS coverage",
        "coalesce(reparameterised, false) AS reparameterised",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``contamination_report`` flags and return the rest unchanged."""
    contaminated_keys = materialize(
        find_benchmark_matches(docs, benchmark).select(*KEY).distinct()
    )
    return lookup_join(
        with_document_key(docs), contaminated_keys, KEY, "left_anti"
    ).select("row.*")
