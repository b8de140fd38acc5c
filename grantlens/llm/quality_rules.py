"""Quality rules combined by weak supervision, in DataFrame functions only.

Each rule votes good, votes bad or abstains. Expectation-maximisation learns from the votes alone how
often each rule is right on good and on bad documents (Dawid and Skene, 1979). A document is then kept
by its posterior probability of being good, so one broken rule need not condemn it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.corpus import (
    DOC_KEY,
    key_columns,
    bind_once,
    text_or_empty,
    exclude_documents,
    split_words,
)
from grantlens.operators.staging import checkpoint, stage

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The model is fitted on the counts of vote patterns, of which n rules have at most 3^n.
MAX_RULES = 12

# What is assumed before any vote is seen, and how many documents that assumption is worth: a good document
# passes nearly every rule, a bad one about half of them. This also tells the two classes apart.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY = {GOOD: 0.98, BAD: 0.5}
_PRIOR_DOCUMENTS = 20

_TOLERANCE = 1e-7


@dataclass(frozen=True)
class QualityRule:
    """SQL conditions on the columns of ``text_statistics``. The rule abstains if neither holds."""

    name: str
    good_if: str
    bad_if: str


RULES = (
    QualityRule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "letters",
        "n_non_letters <= 0.08 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    QualityRule(
        "alphabetic_words",
        "n_letterless <= 0.05 * n_words",
        "n_letterless > 0.2 * n_words",
    ),
    QualityRule(
        "capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.4 * word_chars"
    ),
    QualityRule(
        "word_length",
        "word_chars BETWEEN 3.5 * n_words AND 8 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    QualityRule(
        "function_words",
        "n_short_words BETWEEN 0.15 * n_words AND 0.6 * n_words",
        "n_short_words < 0.06 * n_words",
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words <= 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    QualityRule(
        "repeated_words", "n_stutters <= 0.03 * n_words", "n_stutters > 0.15 * n_words"
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
)


def text_statistics(text: Column) -> Column:
    """A struct of the counts that rules look at. Words are the stretches between ASCII white space.

    ``word_chars`` counts code points in words, ``n_symbols`` those of ``#*$%&|<>``, ``n_non_letters``
    ASCII digits and punctuation, ``n_capitals`` A-Z. Of the words, ``n_letterless`` have no letter,
    ``n_short_words`` have two or three characters and ``n_stutters`` equal the word before. ``n_lines``
    hold a word, and ``n_dup_lines`` of them equal an earlier line. ``n_repeat_words`` lie in a three-word
    window that the text has more than once.
    """

    def is_letterless(word: Column) -> Column:
        # The comparisons settle most words without the pattern.
        return ((word < "a") | (word >= "{")) & ~word.rlike(r"\pL")

    def counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        marks = parts["marks"]
        figures = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(marks, "[^#*$%&|<>]+", "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_non_letters": F.length(F.regexp_replace(marks, "[A-Z]+", "")),
            "n_capitals": F.length(F.regexp_replace(marks, "[^A-Z]+", "")),
            "n_letterless": F.size(F.filter(words, is_letterless)),
            "n_short_words": F.size(
                F.filter(words, lambda word: F.length(word).between(2, 3))
            ),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(figure.cast("long").alias(name) for name, figure in figures.items())
        )

    return bind_once(
        F.struct(
            split_words(text).alias("words"),
            F.filter(
                F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
            ).alias("lines"),
            F.regexp_replace(text, r"[^\x21-\x60\x7B-\x7E]+", "").alias("marks"),
        ),
        counts,
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice.

    Sorting plain integers, each a window's hash above its position, leaves the few windows that may
    repeat. Only those are then compared as text.
    """

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + step) for step in range(3)]

    def with_equal_neighbour(ordered: Column, key) -> Column:
        def is_twin(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(ordered, i + 1))) | (
                key(item) == key(F.get(ordered, i - 1))
            )

        return F.filter(ordered, is_twin)

    def spelled_out(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("phrase"), start.alias("start")
        )

    def covered(starts: Column) -> Column:
        newly = F.transform(
            starts, lambda start, i: F.least(F.lit(3), start - F.get(starts, i - 1))
        )
        return F.aggregate(newly, F.lit(0), lambda total, count: total + count)

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda start: F.shiftleft(F.xxhash64(*window(start)), 32).bitwiseOR(
            start.cast("long")
        ),
    )
    suspects = bind_once(
        F.sort_array(hashed),
        lambda ordered: with_equal_neighbour(ordered, lambda x: F.shiftright(x, 32)),
    )
    phrases = F.sort_array(F.transform(suspects, spelled_out))
    repeats = bind_once(
        phrases, lambda ordered: with_equal_neighbour(ordered, lambda x: x["phrase"])
    )
    return F.when(
        F.size(words) > 3, bind_once(F.sort_array(repeats["start"]), covered)
    ).otherwise(0)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents and, as ``accuracy[truth][rule]``, how often a vote on either class is right.

    An abstention is no evidence, so a corpus without bad documents is not split by where the rules are unsure.
    """

    good_share: float
    accuracy: Mapping[int, Sequence[float]]

    @classmethod
    def fit(
        cls, patterns: Mapping[tuple[int, ...], int], n_rules: int, max_steps: int = 500
    ) -> LabelModel:
        """Run expectation-maximisation on the number of documents with each pattern of votes."""
        model = cls(
            _PRIOR_GOOD_SHARE,
            {truth: [prior] * n_rules for truth, prior in _PRIOR_ACCURACY.items()},
        )
        beliefs = {votes: model.posterior(votes) for votes in sorted(patterns)}
        for _ in range(max_steps):
            model = cls._most_likely(patterns, beliefs, n_rules)
            former, beliefs = beliefs, {
                votes: model.posterior(votes) for votes in beliefs
            }
            if all(
                abs(beliefs[votes] - former[votes]) < _TOLERANCE for votes in beliefs
            ):
                break
        return model

    @classmethod
    def _most_likely(
        cls, patterns: Mapping[tuple, int], beliefs: Mapping[tuple, float], n_rules: int
    ) -> LabelModel:
        def estimate(hits: float, trials: float, prior: float) -> float:
            return (hits + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)

        good = {votes: patterns[votes] * belief for votes, belief in beliefs.items()}
        expected = {
            GOOD: good,
            BAD: {votes: patterns[votes] - count for votes, count in good.items()},
        }
        accuracy = {
            truth: [
                estimate(
                    sum(
                        count for votes, count in counts.items() if votes[rule] == truth
                    ),
                    sum(
                        count
                        for votes, count in counts.items()
                        if votes[rule] != ABSTAIN
                    ),
                    _PRIOR_ACCURACY[truth],
                )
                for rule in range(n_rules)
            ]
            for truth, counts in expected.items()
        }
        return cls(
            estimate(sum(good.values()), sum(patterns.values()), _PRIOR_GOOD_SHARE),
            accuracy,
        )

    def accuracies(self) -> list[float]:
        """For each rule, the estimated share of all its votes that are right."""
        pairs = zip(self.accuracy[GOOD], self.accuracy[BAD])
        return [
            self.good_share * on_good + (1 - self.good_share) * on_bad
            for on_good, on_bad in pairs
        ]

    def posterior(self, votes: Sequence[int]) -> float:
        """The probability that a document with these votes is good."""
        evidence = sum(self._evidence(rule, vote) for rule, vote in enumerate(votes))
        return 1 / (1 + math.exp(-self._prior_odds() - evidence))

    def posterior_column(self, votes: Column) -> Column:
        """``posterior`` of a column of vote arrays."""
        odds = F.lit(self._prior_odds())
        for rule in range(len(self.accuracy[GOOD])):
            odds += F.lit(
                [self._evidence(rule, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )[votes[rule] - BAD]
        return 1 / (1 + F.exp(-odds))

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule: int, vote: int) -> float:
        if vote == ABSTAIN:
            return 0.0
        return vote * math.log(
            self.accuracy[vote][rule] / (1 - self.accuracy[-vote][rule])
        )


@dataclass(frozen=True)
class QualityAssessment:
    """The fitted model and one verdict per input row."""

    model: LabelModel
    verdicts: DataFrame


def assess_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> QualityAssessment:
    """Fit the label model on the votes for all documents, and judge each of them.

    A verdict has ``doc_id``, ``KEY``, the fields of ``text_statistics``, ``votes`` in the order of
    ``rules``, the posterior ``quality``, ``base_failed`` (under 50 words, or over half of them in
    repeated windows) and ``kept`` (not that, and ``quality`` of at least ``threshold``). Texts are read
    once, whole, and other columns not at all.

    A null or empty text counts zero throughout, gets no votes and fails. Null ids and repeated rows get
    verdicts like any other, and every row counts in the fit. An empty table leaves the prior model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    ballots = [
        F.when(F.col("n_words") == 0, ABSTAIN)
        .when(F.expr(rule.bad_if), BAD)
        .when(F.expr(rule.good_if), GOOD)
        .otherwise(ABSTAIN)
        for rule in rules
    ]
    counted = docs.select(
        "doc_id", *key_columns(), F.inline(F.array(text_statistics(text_or_empty())))
    )
    voted = checkpoint(
        counted.withColumn("votes", F.array(*ballots).cast("array<tinyint>"))
    )
    patterns = {
        tuple(votes): count for votes, count in voted.groupBy("votes").count().collect()
    }
    model = LabelModel.fit(patterns, len(rules))
    verdicts = voted.withColumns(
        {
            "quality": model.posterior_column(F.col("votes")),
            "base_failed": F.expr(
                f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
            ),
        }
    )
    return QualityAssessment(
        model,
        verdicts.withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
        ),
    )


def filter_good_documents(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """The rows of ``docs`` that ``assess`` keeps, with all their columns."""
    return exclude_documents(
        docs,
        stage(
            assess_quality(docs, rules, threshold)
            .verdicts.filter("NOT kept")
            .select(DOC_KEY)
        ),
    )
