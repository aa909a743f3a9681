"""Score document quality with weak supervision, without labelled data.

Each rule votes good or bad, or abstains. Expectation-maximisation (EM) estimates each rule's
accuracy from the agreement between rules, and documents are filtered on their posterior probability
of being good. A single unreliable rule therefore cannot reject a document, but a few reliable ones
can.

Texts are scanned once, using Spark's built-in functions. The model is fitted on all documents,
aggregated into counts per vote pattern, of which there are at most ``3 ** len(rules)``.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldlore.llm.columns import WORD, let, index_array
from fieldlore.llm.corpus import doc_id, text_or_empty
from fieldlore.scratch import materialize

log = logging.getLogger(__name__)

VOTES = BAD, ABSTAIN, GOOD = -1, 0, 1
VotePattern = tuple[int, ...]

MAX_RULES = 12
MAX_STEPS = 200
# Pseudocounts of correct, abstaining and incorrect votes for each rule and class. This smoothing
# stabilises the estimates on small corpora.
PRIOR_VOTES = {1: 4.0, 0: 5.0, -1: 1.0}
# Hard filter: reject documents that are too short or too repetitive, regardless of the votes.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_PLAIN_WORD = r"(?<!\S)\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:?!]?(?!\S)"


class Rule(NamedTuple):
    """A labelling function made of SQL predicates on ``text_statistics``; ``bad`` has priority."""

    name: str
    bad: str = "false"
    good: str = "false"


RULES = (
    Rule("length", bad="n_words < 50"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("letters", bad="n_letters < 0.88 * word_chars"),
    Rule("capitals", bad="n_capitals > 0.2 * n_letters"),
    Rule("exclamations", bad="n_exclamations > 0.1 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.2 * n_words"),
    Rule(
        "vocabulary",
        bad="n_distinct_words < pow(n_words, 0.7)",
        good="n_distinct_words > pow(n_words, 0.85)",
    ),
    Rule(
        "sentences",
        bad="n_words > 60 * (n_full_stops + 1)",
        good="n_words > 5 * n_full_stops AND n_words < 30 * n_full_stops",
    ),
    Rule(
        "plain_prose",
        bad="n_plain_words - n_repeat_words < 0.7 * n_words",
        good="n_plain_words - n_repeat_words > 0.85 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's vote probabilities given either class."""

    good_share: float
    on_good: list[dict[int, float]]
    on_bad: list[dict[int, float]]

    @property
    def accuracies(self) -> list[float]:
        """Each rule's probability of being correct when it does not abstain."""
        p_good = self.good_share
        rule_probs = zip(self.on_good, self.on_bad)
        return [
            (p_good * good[GOOD] + (1 - p_good) * bad[BAD])
            / (1 - p_good * good[ABSTAIN] - (1 - p_good) * bad[ABSTAIN])
            for good, bad in rule_probs
        ]

    @cached_property
    def weights(self) -> list[dict[int, float]]:
        """The log-likelihood ratio of good to bad for each rule and vote."""
        rule_probs = zip(self.on_good, self.on_bad)
        return [
            {vote: math.log(good[vote] / bad[vote]) for vote in VOTES}
            for good, bad in rule_probs
        ]

    @property
    def prior(self) -> float:
        """The prior log-odds that a document is good."""
        return math.log(self.good_share / (1 - self.good_share))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Trigram hashes, with positions packed into their low bits, are sorted to find the few candidate
    duplicates. Only those are compared as strings.
    """

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def has_equal_neighbour(entry: Column, index: Column) -> Column:
            prev_key, next_key = (key(get(entries, index + step)) for step in (-1, 1))
            return key(entry).eqNullSafe(prev_key) | key(entry).eqNullSafe(next_key)

        return F.filter(entries, has_equal_neighbour)

    def get_trigram(pos: Column) -> list[Column]:
        return [get(words, pos + offset) for offset in range(3)]

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(concat_ws(" ", *get_trigram(pos)).alias("text"), pos.alias("at"))

    hashes = transform(
        index_array(size(words) - 2),
        lambda pos: shiftleft(xxhash64(*get_trigram(pos)), 32) + pos,
    )
    candidates = let(
        sort_array(hashes),
        lambda arr: find_duplicates(arr, lambda e: shiftright(e, 32)),
    )
    trigrams = sort_array(transform(candidates, unpack_trigram))
    starts = let(
        trigrams, lambda arr: find_duplicates(arr, lambda entry: entry.text)
    ).at
    covered = flatten(transform(starts, lambda pos: sequence(pos, pos + 2)))
    return size(array_distinct(covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute the per-row counts available to rules. Words are split on ASCII whitespace."""
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, char_class + "+", ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_plain_words": regexp_count(text, lit(_PLAIN_WORD)),
        "n_letters": length(text) - count_chars(r"[^\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_exclamations": length(text) - length(replace(text, lit("!"))),
        "n_full_stops": length(text) - length(replace(text, lit("."))),
    }
    return (
        docs.select(doc_id(), text_or_empty().alias("text"))
        .withColumns(
            {
                "words": regexp_extract_all(text, lit(WORD), 0),
                "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
            }
        )
        .select(
            "doc_id",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def _vote_probabilities(
    pattern_counts: Mapping[VotePattern, float], label: int, n_rules: int
) -> list[dict[int, float]]:
    """Estimate each rule's smoothed vote distribution from the pattern counts of one class."""
    vote_counts = [
        {vote: PRIOR_VOTES[vote * label] for vote in VOTES} for _ in range(n_rules)
    ]
    for votes, n in pattern_counts.items():
        for counts, vote in zip(vote_counts, votes):
            counts[vote] += n
    return [
        {vote: n / sum(counts.values()) for vote, n in counts.items()}
        for counts in vote_counts
    ]


def fit_label_model(
    pattern_counts: Mapping[VotePattern, int], n_rules: int
) -> LabelModel:
    """Fit the model to document counts per vote pattern using EM, initialised by majority vote.

    Abstentions also count as evidence, so rules that never vote good can corroborate each other.
    """
    log_odds = {votes: 2.0 * sum(votes) for votes in sorted(pattern_counts)}
    for _ in range(MAX_STEPS):
        n_good = {
            votes: pattern_counts[votes] / (1 + math.exp(-logit))
            for votes, logit in log_odds.items()
        }
        n_bad = {votes: pattern_counts[votes] - n for votes, n in n_good.items()}
        p_good = (sum(n_good.values()) + 1) / (sum(pattern_counts.values()) + 2)
        model = LabelModel(
            p_good,
            _vote_probabilities(n_good, GOOD, n_rules),
            _vote_probabilities(n_bad, BAD, n_rules),
        )
        prev_log_odds = log_odds
        log_odds = {
            votes: model.prior + sum(map(dict.get, model.weights, votes))
            for votes in n_good
        }
        if math.dist(prev_log_odds.values(), log_odds.values()) < 1e-6:
            break
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``text_statistics`` with ``base_failed``, ``p_good`` and ``kept``.

    ``objections`` lists the rules that voted bad. A row is kept if it does not match
    ``BASE_FAILURE`` and ``p_good`` is at least ``threshold``. Null, empty and blank texts have no
    words and are rejected, and long texts are not truncated. Null ids and duplicate rows are
    preserved, and every row contributes to the model. Other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"there must be 1 to {MAX_RULES} rules, to bound the vote patterns"
        )
    stats_df = materialize(text_statistics(docs))
    votes = [
        when(expr(rule.bad), BAD).when(expr(rule.good), GOOD).otherwise(ABSTAIN)
        for rule in rules
    ]
    pattern_counts = stats_df.groupBy(array(*votes)).count().collect()
    model = fit_label_model(
        {tuple(pattern): n for pattern, n in pattern_counts}, len(rules)
    )
    log.info(
        "rule accuracies: %s", {r.name: a for r, a in zip(rules, model.accuracies)}
    )
    vote_weights = (
        get(lit([*weights.values()]), vote - BAD)
        for weights, vote in zip(model.weights, votes)
    )
    p_good = 1 / (1 + exp(-sum(vote_weights, model.prior)))
    base_failed = expr(BASE_FAILURE)
    failed_rules = (when(vote == BAD, rule.name) for rule, vote in zip(rules, votes))
    return stats_df.withColumns(
        {
            "base_failed": base_failed,
            "p_good": p_good,
            "kept": ~base_failed & (p_good >= threshold),
            "objections": array_compact(array(*failed_rules)),
        }
    )
