"""Match fields to glossary terms by the words in their names and definitions.

Words are weighted by inverse document frequency (IDF). Either of two signals can match on its own:

* the field's name is similar to the term or one of its spellings;
* its definition is similar to the term's, or mentions the term as its subject.

The last word of a name is its *head* noun: "ward notes" are notes, not a ward. A head that does
not occur in the term lowers the score but does not rule the term out.

Fields are deduplicated by name and definition into *texts*. Prefix filtering compares each text
only with the terms whose rarest words it shares. No other term can reach the threshold.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    arrays_overlap,
    bround,
    col,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    map_contains_key,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from fieldlore.functions.text import normalize_key, split_words
from fieldlore.operators import lookups as lists
from fieldlore.operators.frames import count_by, fill_blanks, union_all
from fieldlore.operators.joins import lookup_join, tiled_join
from fieldlore.scratch import materialize, write_snapshot

# Scores for a perfect match on the name alone and on the definition alone.
NAME_TRUST, DEFINITION_TRUST = 0.85, 0.75
# Penalty multipliers for when the name's head, or another of its words, is not in the term.
FOREIGN_HEAD, FOREIGN_MODIFIER = 0.4, 0.55

_TEXT_COLUMNS = ["field_name", "field_definition"]
_WORD_KEY = ["in_name", "word"]
_PHRASE_KEY = ["term", "kind", "phrase"]


def _tokenize_terms(terms: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return each term phrase's distinct words, flagged to match field names or definitions."""
    stack_expr = (
        "stack(3, 'name', term, 'subject', term, 'definition', term_definition)"
    )
    phrases = terms.selectExpr("term", f"{stack_expr} AS (kind, phrase)").union(
        spellings.selectExpr("term", "'name'", "field_name")
    )
    return phrases.distinct().select(
        *_PHRASE_KEY,
        expr("kind = 'name' AS in_name"),
        explode(array_distinct(split_words("phrase"))).alias("word"),
    )


def _tokenize_texts(texts: DataFrame) -> DataFrame:
    phrases = texts.selectExpr(
        "text_no",
        "stack(2, true, field_name, false, field_definition) AS (in_name, phrase)",
    )
    word = explode(array_distinct(split_words("phrase"))).alias("word")
    return phrases.select("text_no", "in_name", word)


def _select_prefix_words(term_words: DataFrame, min_score: float) -> DataFrame:
    """Select each phrase's highest-weighted words until the rest cannot reach ``min_score``.

    Words common to many terms or fields have low weights, so they are left out of the join.
    """
    phrase_window = Window.partitionBy(*_PHRASE_KEY)
    squared_norm = expr("sum(weight * weight)")
    cumulative_share = squared_norm.over(
        phrase_window.orderBy("weight", "word")
    ) / squared_norm.over(phrase_window)
    min_share = (1 - sqrt(1 - min_score)) / max(NAME_TRUST, DEFINITION_TRUST)
    prefix_words = term_words.withColumn("share", cumulative_share).where(
        col("share") >= min_share
    )
    return prefix_words.select("term", *_WORD_KEY).distinct()


def _collect_weights(condition: str) -> Column:
    """Aggregate the rows that meet ``condition`` into a map from word to weight."""
    entries = f"collect_list(if({condition}, struct(word, weight), NULL))"
    return map_from_entries(sort_array(expr(entries)))


def _squared_norm(vector: Column, mask: Column | None = None) -> Column:
    """Sum a map's squared weights, restricted to the words in ``mask`` if given."""
    if mask is not None:
        vector = map_filter(vector, lambda word, _: map_contains_key(mask, word))
    return aggregate(
        map_values(vector), lit(0.0), lambda total, weight: total + weight**2
    )


def _squared_cosine_similarity(phrase: Column, text: Column) -> Column:
    """Return the squared cosine similarity of two maps whose shared words have equal weights."""
    return zeroifnull(
        try_divide(
            _squared_norm(phrase, text) ** 2,
            _squared_norm(phrase) * _squared_norm(text),
        )
    )


def _score_name_similarity() -> Column:
    def score_spelling(spelling: Column) -> Column:
        has_head = map_contains_key(spelling, col("head"))
        return _squared_cosine_similarity(spelling, col("name")) * when(
            has_head, 1.0
        ).otherwise(FOREIGN_HEAD)

    return zeroifnull(array_max(transform("names", score_spelling)))


def _score_definition_similarity() -> Column:
    """Score how well a definition matches the term's definition or has the term as its subject.

    The term is the subject if the definition contains the term's words and no rarer word. That
    score is penalised if the definition also repeats field name words that are not in the term,
    unless they only modify the head and the definition has term words that the name lacks.
    """
    text = col("definition")
    subject = col("subject")
    subject_score = try_divide(
        _squared_norm(subject, text),
        greatest(_squared_norm(subject), array_max(map_values(text)) ** 2),
    )
    unmatched_words = array_except(
        map_keys("name"), flatten(transform("names", map_keys))
    )
    repeated_words = array_intersect(unmatched_words, map_keys(text))
    definition_only_words = array_except(map_keys(text), map_keys("name"))
    is_confirmed = arrays_overlap(definition_only_words, map_keys(subject))
    penalty_factor = (
        when(array_contains(repeated_words, col("head")), FOREIGN_HEAD)
        .when((size(repeated_words) > 0) & ~is_confirmed, FOREIGN_MODIFIER)
        .otherwise(1.0)
    )
    return greatest(
        _squared_cosine_similarity(col("term_definition"), text),
        subject_score * penalty_factor,
    )


def _select_best_terms(
    texts: DataFrame, count: int, glossary: DataFrame, min_score: float
) -> DataFrame:
    text_words = _tokenize_texts(texts)
    doc_frequencies = count_by(union_all([text_words, glossary]), _WORD_KEY, "holders")
    idf = materialize(
        doc_frequencies.selectExpr(*_WORD_KEY, f"ln(1 + {count} / holders) AS weight")
    )
    text_words = materialize(lookup_join(text_words, idf, _WORD_KEY))
    term_words = materialize(lookup_join(glossary, idf, _WORD_KEY))

    candidates = tiled_join(
        text_words.drop("weight"),
        _select_prefix_words(term_words, min_score),
        _WORD_KEY,
    )
    text_vectors = text_words.groupBy("text_no").agg(
        _collect_weights("in_name").alias("name"),
        _collect_weights("NOT in_name").alias("definition"),
    )
    term_vectors = (
        term_words.groupBy(*_PHRASE_KEY)
        .agg(_collect_weights("true").alias("vector"))
        .groupBy("term")
        .agg(
            expr("collect_list(vector) FILTER (WHERE kind = 'name') AS names"),
            expr("first(vector) FILTER (WHERE kind = 'subject') AS subject"),
            expr("first(vector) FILTER (WHERE kind = 'definition') AS term_definition"),
        )
    )
    pairs = (
        candidates.select("text_no", "term").distinct().join(text_vectors, "text_no")
    )
    similarities = {
        "name_similarity": _score_name_similarity(),
        "definition_similarity": _score_definition_similarity(),
    }
    name_score, definition_score = map(col, similarities)
    mismatch_probability = (1 - NAME_TRUST * name_score) * (
        1 - DEFINITION_TRUST * definition_score
    )
    return (
        lookup_join(pairs.join(texts, "text_no"), term_vectors, "term")
        .withColumns({name: bround(value, 6) for name, value in similarities.items()})
        .withColumn("score", bround(1 - mismatch_probability, 6))
        .groupBy(*_TEXT_COLUMNS)
        .agg(F.max(struct("score", "term", *similarities)).alias("best"))
        .where(col("best.score") >= min_score)
        .select(
            *_TEXT_COLUMNS,
            *[f"best.{name}" for name in ("term", "score", *similarities)],
        )
    )


def match_glossary_terms(
    master: DataFrame, lookups: DataFrame, min_score: float
) -> DataFrame:
    """Return the best term for each field whose name is not a known spelling, ignoring case.

    ``name_similarity`` and ``definition_similarity`` range from 0 to 1. ``score`` combines them
    as independent probabilities that the field matches the term (noisy-OR).
    """
    terms = lists.get_term_definitions(lookups).where("term != ''")
    spellings = lists.get_term_spellings(lookups, terms)
    fields = fill_blanks(master, "columnid", "datasetid", *_TEXT_COLUMNS)
    name_key = normalize_key("field_name").alias("name")
    distinct_texts = fields.select(*_TEXT_COLUMNS).distinct().select("*", name_key)
    texts = write_snapshot(
        lookup_join(
            distinct_texts,
            spellings.select(name_key).where("name != ''"),
            "name",
            "left_anti",
        ).select(
            *_TEXT_COLUMNS,
            try_element_at(split_words("field_name"), lit(-1)).alias("head"),
            monotonically_increasing_id().alias("text_no"),
        )
    )
    best_matches = _select_best_terms(
        texts.rows, texts.count, _tokenize_terms(terms, spellings), min_score
    )
    return lookup_join(fields, best_matches, _TEXT_COLUMNS, "inner").drop(
        "field_definition"
    )
