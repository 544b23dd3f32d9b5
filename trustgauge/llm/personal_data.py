"""Finding personal data without labelled examples, by weak supervision (Ratner and others, NIPS 2016).

The labelers of `span_labelers` vote on every candidate span of the corpus. Expectation-maximisation estimates how
reliable each is from how often they agree (Dawid and Skene, 1979), which gives each candidate a soft label. Those
labels train a naive Bayes span classifier that also weighs a span's shape and words, so it can judge spans that no
labeler knows.

Everything that touches a text or a span is a built-in function. Only two tables of a fixed size are collected.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exists,
    exp,
    explode,
    inline,
    lit,
    struct,
    transform,
)

from trustgauge.functions.columns import typed_lit
from trustgauge.llm.span_labelers import (
    FEATURE_BUCKETS,
    SPAN_KINDS,
    LABELERS,
    candidate_spans,
)
from trustgauge.runtime import materialize

# What is assumed before any evidence, and how many observations that is worth.
_PRIOR_RELIABILITY = {"format": 0.9, "gazetteer": 0.8, "cue": 0.85, "other_use": 0.9}
_PRIOR_PII_PROBABILITY = 0.3
_PRIOR_PSEUDO_COUNT = 20

_MAX_RELIABILITY = 0.99
_EM_STEPS = 200


@dataclass(frozen=True)
class SpanClassifier:
    """The reliability of each labeler, and the log-odds that each bucket of features adds for each kind."""

    reliabilities: Mapping[str, float]
    feature_weights: Sequence[Sequence[float]]

    def spans(self, text: str = "text") -> Column:
        """The personal data in a text, as in `find_personal_data`. It is a plain column, so it works on streams too."""
        return self.accepted(candidate_spans(text))

    def accepted(self, candidates: Column) -> Column:
        weights = typed_lit(self.feature_weights, "ARRAY<ARRAY<DOUBLE>>")
        names = lit([kind.name for kind in SPAN_KINDS])

        def judged(span: Column) -> Column:
            by_votes = _log_odds(span["votes"], self.reliabilities)
            odds = aggregate(
                span["features"],
                by_votes,
                lambda total, bucket: total + weights[span["kind"]][bucket],
            )
            fields = [span[name].alias(name) for name in ("start", "end", "base")]
            return struct(
                names[span["kind"]].alias("kind"),
                *fields,
                _sigmoid(odds).alias("probability"),
            )

        return F.filter(
            transform(candidates, judged),
            lambda span: span["base"] | (span["probability"] > 0.5),
        )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """A row (doc_id, spans) for each row of `docs`, by a classifier that is trained on all their texts.

    A span has kind, start, end (code points from 0, exclusive), base and probability. Base spans are the well-formed
    emails, IP addresses, cards and international phone numbers, and always stay. The classifier adds the other
    candidates that are more likely personal than not. Spans are in the order of `KINDS` and then of their start, and
    those of different kinds may overlap.

    A null or empty text has no spans. doc_id is only passed on, so it may be null or repeated. Other columns are
    ignored, and no rows give no rows. Each text is searched once, and none is shuffled.
    """
    searched = materialize(
        docs.select("doc_id", candidate_spans("text").alias("candidates"))
    )
    classifier = _train_classifier(searched.select(inline("candidates")))
    return searched.select(
        "doc_id", classifier.accepted(col("candidates")).alias("spans")
    )


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """The classifier that `find_personal_data` would use on `docs`, to apply to other texts."""
    return _train_classifier(materialize(docs.select(inline(candidate_spans("text")))))


def estimate_reliabilities(patterns: Mapping[tuple[int, ...], int]) -> dict[str, float]:
    """How often each labeler is right when it votes, from the number of candidates with each pattern of votes.

    A lone vote says nothing about its labeler, so only patterns with two votes or more count. No labeler is taken to
    be worse than a coin.
    """
    contested = {
        votes: count for votes, count in patterns.items() if sum(map(abs, votes)) > 1
    }
    assumed = [_PRIOR_RELIABILITY[labeler] for labeler in LABELERS]
    reliabilities = assumed
    for _ in range(_EM_STEPS):
        right = [_PRIOR_PSEUDO_COUNT * reliability for reliability in assumed]
        cast = [_PRIOR_PSEUDO_COUNT] * len(assumed)
        for votes, count in sorted(contested.items()):
            odds = math.exp(
                sum(
                    vote * _logit(reliability)
                    for vote, reliability in zip(votes, reliabilities)
                )
            )
            for labeler, vote in enumerate(votes):
                if vote:
                    right[labeler] += count * (odds if vote > 0 else 1) / (1 + odds)
                    cast[labeler] += count
        reliabilities = [
            min(max(hits / total, 0.5), _MAX_RELIABILITY)
            for hits, total in zip(right, cast)
        ]
    return dict(zip(LABELERS, reliabilities))


def _train_classifier(candidates: DataFrame) -> SpanClassifier:
    patterns = candidates.groupBy("votes").count().collect()
    reliabilities = estimate_reliabilities(
        {tuple(votes): count for votes, count in patterns}
    )

    voted = candidates.where(exists("votes", lambda vote: vote != 0))
    soft_label = _sigmoid(_log_odds(col("votes"), reliabilities))
    features = voted.select(
        "kind", soft_label.alias("label"), explode("features").alias("bucket")
    )
    tallies = sorted(
        features.groupBy("kind", "bucket").agg(F.sum("label"), F.count("*")).collect()
    )

    personal, seen = Counter(), Counter()
    for kind, _, labels, count in tallies:
        personal[kind] += labels
        seen[kind] += count
    weights = [[0.0] * FEATURE_BUCKETS for _ in SPAN_KINDS]
    for kind, bucket, labels, count in tallies:
        usual = personal[kind] / seen[kind]
        here = (labels + _PRIOR_PSEUDO_COUNT * usual) / (count + _PRIOR_PSEUDO_COUNT)
        weights[kind][bucket] = round(_logit(here) - _logit(usual), 4)
    return SpanClassifier(reliabilities, weights)


def _logit(share: float) -> float:
    return math.log(share / (1 - share))


def _log_odds(votes: Column, reliabilities: Mapping[str, float]) -> Column:
    weighed = (
        votes[place] * _logit(reliabilities[labeler])
        for place, labeler in enumerate(LABELERS)
    )
    return sum(weighed, lit(_logit(_PRIOR_PII_PROBABILITY)))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
