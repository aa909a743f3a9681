"""Score document toxicity by matching abusive clauses.

Tokens are mapped to token classes and matched against ``clause_grammar``. A document's evidence is
the sum of its matched clause weights. Labelled examples are used to learn additional insults and
their stems, in any language in the corpus, and to calibrate evidence to a probability.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    exp,
    explode,
    expr,
    least,
    lit,
    ln,
    log,
    log1p,
    xxhash64,
)

from fieldlore.llm import clause_grammar as grammar
from fieldlore.llm.corpus import doc_id, valid_utf8_text
from fieldlore.llm.workers import WorkerLocal, map_texts
from fieldlore.operators.frames import repartition_by_keys
from fieldlore.scratch import write_snapshot
from fieldlore.sources.tasks import Record, map_records, pickle_module_by_value

# Built-in lexicon of words and punctuation by token class, available without training.
BASE_WORDS = {
    grammar.INSULT: """idiot idiots moron morons imbecile cretin stupid dumb loser losers jerk scum
        scumbag pathetic worthless disgusting bastard asshole""",
    grammar.HARM: "kill hurt stab shoot strangle punch murder torture die",
    grammar.INTENT: "i'll we'll will gonna going should hope deserve deserves",
    grammar.TARGET: "you you're your yourself yourselves dich dir euch toi vous eres usted",
    grammar.NEGATION: """not never nobody neither isn't aren't wasn't weren't don't doesn't didn't
        won't wouldn't shouldn't kein keine niemals nunca jamais""",
    grammar.REPORT: """said says wrote called claimed quoted reported alleged shouted sagte nannte
        dijo llamó disait""",
    grammar.QUOTE: '" “ ” „ « »',
    grammar.PAUSE: ", ; : but",
    grammar.STOP: ". ! ? ¶",
}
# Maximum number of labelled rows used for training, sampled by a hash of their ids.
MAX_EXAMPLES = 20_000
STEM_LETTERS = range(4, 9)
# A word or stem is a candidate insult if it meets both thresholds: the ratio of its rate in toxic
# examples to its rate in non-toxic ones, and a log-likelihood ratio that rules out chance.
MIN_RATE_RATIO = 12
MIN_SURPRISE = 10
MAX_CANDIDATES = 100_000
# Log-odds coefficients: intercept, log(1 + evidence) and log(1 + evidence per 100 words).
# With these defaults, a single untargeted insult is non-toxic and a targeted one is toxic.
PRIOR_COEFFICIENTS = (-5.0, 4.5, 0.25)
THRESHOLD = 0.5

_TOKEN = re.compile(r"""[^\W_]+(?:'[^\W_]+)*|[.!?¶,;:"“”„«»]""")
_WORD_CACHE_SIZE = 300_000


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult weights (a trailing ``*`` marks a stem) and fitted logistic coefficients."""

    insults: Mapping[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = PRIOR_COEFFICIENTS


def _normalize_and_split(text: str) -> list[str]:
    return text.lower().replace("’", "'").replace("\n", " ¶ ").split()


def _word_and_stems(word: str) -> list[str]:
    """Return the word and its stems, most specific first."""
    return [
        word,
        *(word[:size] + "*" for size in reversed(STEM_LETTERS) if size <= len(word)),
    ]


class _ClauseMatcher(dict):
    """Matches abusive clauses. The dict caches token classes per whitespace-delimited chunk."""

    def __init__(self, insults: Mapping[str, float]):
        self._table = grammar.compile_grammar()
        self._shared = {}
        self._lexicon = {
            term: (grammar.INSULT, weight) for term, weight in insults.items()
        }
        for token_class, words in BASE_WORDS.items():
            self._lexicon |= dict.fromkeys(words.split(), (token_class, 1.0))
        self._openings = {term[: STEM_LETTERS[0]] for term in self._lexicon}

    def _classify(self, word: str) -> tuple[int, float]:
        terms = (
            _word_and_stems(word) if word[: STEM_LETTERS[0]] in self._openings else ()
        )
        return next(filter(None, map(self._lexicon.get, terms)), (grammar.WORD, 0.0))

    def __missing__(self, chunk: str) -> tuple:
        classes = tuple(map(self._classify, _TOKEN.findall(chunk)))
        if len(self) < _WORD_CACHE_SIZE and len(chunk) < 40:
            self[chunk] = self._shared.setdefault(classes, classes)
        return classes

    def measure(self, text: str) -> tuple[float, int, int]:
        """Return the total weight of matched clauses, the clause count and the word count."""
        chunks = _normalize_and_split(text)
        tokens = chain.from_iterable(map(self.__getitem__, [*chunks, "."]))
        weights = list(grammar.clause_weights(self._table, tokens))
        return sum(weights), len(weights), len(chunks)


def _measure_toxicity(spark: SparkSession, insults: Mapping[str, float]) -> Column:
    matcher = WorkerLocal(spark, _ClauseMatcher, dict(insults))
    return_type = "struct<evidence: double, n_clauses: int, n_words: long>"
    return map_texts(
        valid_utf8_text(),
        lambda texts: list(map(matcher.get().measure, texts)),
        return_type,
    )


def _features(stats: Column) -> list[Column]:
    density = 100 * stats.evidence / (stats.n_words + 100)
    return [lit(1.0), log1p(stats.evidence), log1p(density)]


def _score(stats: Column, model: ToxicityModel) -> Column:
    log_odds = sum(
        weight * feature for weight, feature in zip(model.curve, _features(stats))
    )
    return 1 / (1 + exp(-log_odds))


def _vocabulary(text: str) -> set[str]:
    return {
        word
        for word in _TOKEN.findall(" ".join(set(_normalize_and_split(text))))
        if len(word) > 2
    }


def _count_words(examples: Iterator[Record]) -> Iterator[Record]:
    for batch in batched(examples, 2_000):
        counts_by_label = Counter(), Counter()
        for example in batch:
            counts_by_label[example["toxic"]].update(_vocabulary(example["text"]))
        for toxic, word_counts in enumerate(counts_by_label):
            yield {"toxic": bool(toxic), "counts": list(word_counts.items())}


def _find_candidate_terms(examples: DataFrame) -> dict[str, tuple[float, float]]:
    """Map words and stems overrepresented in toxic examples to (log-likelihood ratio, weight)."""
    partial_counts_df = map_records(
        examples, _count_words, "toxic boolean, counts map<string, long>", 1
    )
    stems_sql = ", ".join(
        f"if(len(word) >= {n}, left(word, {n}) || '*', NULL)" for n in STEM_LETTERS
    )
    word_counts = write_snapshot(
        partial_counts_df.selectExpr("toxic", "explode(counts) AS (word, n)")
        .groupBy("word")
        .agg(expr("sum(if(toxic, n, 0)) AS bad"), expr("sum(if(toxic, 0, n)) AS good")),
        bad=F.sum("bad"),
        good=F.sum("good"),
    )
    if not all(word_counts.metrics.values()):
        return {}
    base_rate = word_counts.metrics["bad"] / sum(word_counts.metrics.values())
    n_toxic = col("bad")
    n_clean = col("good") + 0.25
    rate_ratio = n_toxic / base_rate / (n_clean / (1 - base_rate))
    toxic_rate = n_toxic / (n_toxic + n_clean)
    llr = n_toxic * ln(toxic_rate / base_rate) + n_clean * ln(
        (1 - toxic_rate) / (1 - base_rate)
    )
    candidates_df = (
        word_counts.rows.selectExpr(
            f"explode(array(word, {stems_sql})) AS term", "bad", "good"
        )
        .dropna()
        .groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .where((rate_ratio >= MIN_RATE_RATIO) & (llr >= MIN_SURPRISE))
        .select("term", llr.alias("surprise"), least(log(50.0, rate_ratio), lit(1.0)))
        .orderBy(desc("surprise"), "term")
    )
    return {term: tuple(scores) for term, *scores in candidates_df.take(MAX_CANDIDATES)}


def _learn_insults(examples: DataFrame) -> dict[str, float]:
    """Return the weights of candidates that rank in the top two for multiple toxic examples.

    Near-duplicates of a toxic text make all its rare words correlate with toxicity. The actual
    insults rank higher, so keeping only the top terms filters out these false positives.
    """
    candidates = _find_candidate_terms(examples)

    def get_top_terms(text: str) -> list[str]:
        matches_per_word = (
            [*filter(candidates.get, _word_and_stems(word))]
            for word in _vocabulary(text)
        )
        best_matches = {
            max(terms, key=candidates.get) for terms in matches_per_word if terms
        }
        return sorted(best_matches, key=lambda term: (candidates[term], term))[-2:]

    top_terms = map_texts(
        col("text"), lambda texts: [*map(get_top_terms, texts)], "array<string>"
    )
    term_counts_df = (
        examples.where("toxic")
        .select(explode(top_terms).alias("term"))
        .groupBy("term")
        .count()
    )
    return {
        row.term: candidates[row.term][1]
        for row in term_counts_df.where("count > 1").collect()
    }


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit by damped Newton steps, with a unit normal prior centred on ``PRIOR_COEFFICIENTS``."""
    weights = prior = np.array(PRIOR_COEFFICIENTS)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (labels - probs) - (weights - prior)
        neg_hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(prior))
        step = np.linalg.solve(neg_hessian, gradient)
        weights = weights + step / max(1.0, 2 * np.abs(step).max())
    return tuple(weights.round(6).tolist())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a toxicity model on the texts of at most ``max_examples`` ids from ``labels``.

    Labels with a null ``toxic`` or ``doc_id`` are ignored. Identical texts are deduplicated and
    treated as toxic if any of their labels is. If either class has no examples, the model uses
    only the base lexicon and prior coefficients.
    """
    sampled_labels_df = (
        labels.select(doc_id(), (col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .orderBy(xxhash64("doc_id"), "toxic")
        .limit(max_examples)
    )
    labelled_df = docs.select(doc_id(), valid_utf8_text().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = write_snapshot(
        repartition_by_keys(deduplicated_df, "text"), toxic=count_if("toxic")
    )
    if examples.metrics["toxic"] in (0, examples.count):
        return ToxicityModel()
    insults = _learn_insults(examples.rows)
    features = _features(_measure_toxicity(docs.sparkSession, insults))
    train_data = np.array(examples.rows.select(*features, "toxic").collect(), float)
    return ToxicityModel(
        insults, _fit_logistic_regression(train_data[:, :-1], train_data[:, -1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``evidence`` and ``n_clauses`` for every row.

    Only the text is scored, without truncation. Null or empty text matches no clauses and gets the
    lowest score. Null ids and duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    stats = col("found")
    stats_df = docs.select(
        doc_id(), _measure_toxicity(docs.sparkSession, model.insults).alias("found")
    )
    return stats_df.select(
        "doc_id",
        _score(stats, model).alias("score"),
        "found.evidence",
        "found.n_clauses",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` is strictly below ``threshold``, unchanged."""
    return docs.where(
        _score(_measure_toxicity(docs.sparkSession, model.insults), model) < threshold
    )


pickle_module_by_value(__name__)
