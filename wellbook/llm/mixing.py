"""Resample a corpus to match a target token distribution across domains.

Domain membership is soft: it is the posterior of a classifier trained on a labelled table. Raising
one document's sampling rate therefore adds tokens to several domains, so the rates are found by
solving a bounded least-squares problem rather than by computing one ratio per domain.

Only built-in Spark functions are used. Fitting the rates never shuffles the texts, and only a few
sums per domain are collected to the driver.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wellbook.llm.corpus import (
    select_id_and_text,
    join_decisions,
    checkpoint_to_storage,
    text_version,
    unique_column_name,
    text_or_empty,
)

_log = logging.getLogger(__name__)

_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """Multinomial naive Bayes over hashed words.

    ``weights`` has one row per ``bucket`` seen in training, so at most ``buckets`` rows. Each row's
    ``log_likelihoods`` follow the order of ``domains``.
    """

    domains: Sequence[str]
    log_priors: Sequence[float]
    buckets: int
    weights: DataFrame


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates``, with the target and expected token counts for each domain.

    ``rates`` has ``doc_id``, ``version``, ``n_tokens``, ``posteriors`` by domain, ``rate`` and
    ``copies``. ``missed`` lists the domains whose target is infeasible within the rate bounds, and
    those that have a weight but are unknown to the model.
    """

    rates: DataFrame
    target_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]
    missed: Sequence[str]


def fit_domains(
    examples: DataFrame, num_buckets: int = 1 << 16, max_domains: int = 64
) -> DomainModel:
    """Train the classifier on a table of ``text`` and ``domain``, ignoring rows with a null domain.

    The model is broadcast, so its size is capped: more than ``max_domains`` domains raise an error.
    """
    examples = examples.select(text_or_empty(), col("domain").cast("string")).dropna()
    doc_counts = (
        examples.groupBy("domain")
        .count()
        .orderBy("domain")
        .limit(max_domains + 1)
        .collect()
    )
    if len(doc_counts) > max_domains:
        raise ValueError(f"the labelled table has more than {max_domains} domains")
    domains = [domain for domain, _ in doc_counts]
    counts_by_domain = array([count_if(col("domain") == domain) for domain in domains])
    bucket_counts = checkpoint_to_storage(
        examples.select("domain", explode(_words()).alias("word"))
        .groupBy(_word_bucket(num_buckets))
        .agg(counts_by_domain.cast("array<long>").alias("counts"))
    )
    domain_tokens = _collect_sums(
        bucket_counts, [col("counts")[k] for k in range(len(domains))]
    )
    log_likelihoods = [
        log((col("counts")[k] + _SMOOTHING) / (total + _SMOOTHING * num_buckets))
        for k, total in enumerate(domain_tokens)
    ]
    weights = bucket_counts.select(
        "bucket", array(log_likelihoods).alias("log_likelihoods")
    )
    return DomainModel(
        domains, [math.log(count) for _, count in doc_counts], num_buckets, weights
    )


def predict_domain_memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return the row count (``rows``), ``n_tokens`` and ``posteriors`` of each distinct document.

    Tokens are whitespace-separated words. Words are far from independent, so their summed
    log-likelihood is divided by the square root of the token count. For a text with no known words,
    the posteriors equal the priors.
    """
    words = (
        select_id_and_text(docs)
        .withColumn("version", text_version())
        .select("doc_id", "version", posexplode_outer(_words()).alias("place", "word"))
        .withColumn(
            "bucket", when(col("word").isNotNull(), _word_bucket(model.buckets))
        )
    )
    row_count = count_if(coalesce("place", lit(0)) == 0)
    token_count = (F.count("word") / row_count).cast("long")
    margins = [
        log_prior
        + coalesce(
            try_divide(F.sum(log_likelihood), row_count * sqrt(token_count)), lit(0.0)
        )
        for log_prior, log_likelihood in zip(
            model.log_priors, _elements("log_likelihoods", model.domains)
        )
    ]
    scored = (
        words.join(broadcast(model.weights), "bucket", "left")
        .groupBy("doc_id", "version")
        .agg(
            row_count.alias("rows"),
            token_count.alias("n_tokens"),
            array(margins).alias("margins"),
        )
    )
    exp_margins = [
        exp(margin - array_max("margins"))
        for margin in _elements("margins", model.domains)
    ]
    posteriors = array([value / sum(exp_margins) for value in exp_margins]).cast(
        "array<double>"
    )
    return scored.withColumn("posteriors", posteriors).drop("margins")


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> Mixture:
    """Fit per-document sampling rates from 0 to ``max_rate`` so domain shares match ``weights``.

    The target size is ``total_tokens``, which defaults to the input's token count. Domains without
    a weight keep their current share, and the others split the remainder in proportion to their
    weights. A weighted domain that is unknown to the model is reported as missed; if none is known,
    all rates are equal. A null or empty text gets its rate from the priors and adds no tokens.
    Duplicate rows each count towards the totals but share one output row. An empty input produces
    no rates.

    Iteration stops when every domain is within ``tolerance`` of its target, as a fraction of all
    tokens, or when progress stalls. ``copies`` is the rate, stochastically rounded using a hash of
    the id and ``seed``.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    memberships = checkpoint_to_storage(predict_domain_memberships(docs, model))
    input_tokens, *domain_tokens = _expected_token_totals(
        memberships, lit(1), len(model.domains)
    )
    scale = (
        total_tokens / input_tokens
        if total_tokens is not None and input_tokens
        else 1.0
    )
    targets = [
        scale * tokens
        for tokens in _compute_token_targets(model.domains, domain_tokens, weights)
    ]

    optimizer = _RateOptimizer(
        memberships,
        domain_tokens,
        targets,
        start=min(scale, max_rate),
        max_rate=max_rate,
    )
    token_tolerance = tolerance * scale * input_tokens
    while not optimizer.has_settled(token_tolerance):
        optimizer.step()

    uniform = pmod(xxhash64("doc_id", lit(seed)), lit(1 << 32)) / (1 << 32)
    domain_names = lit(list(model.domains)).cast("array<string>")
    rates = memberships.withColumn("rate", optimizer.rate()).select(
        "doc_id",
        "version",
        "n_tokens",
        map_from_arrays(domain_names, "posteriors").alias("posteriors"),
        "rate",
        floor(col("rate") + uniform).cast("int").alias("copies"),
    )
    target_tokens, expected_tokens = (
        dict(zip(model.domains, tokens)) for tokens in (targets, optimizer.expected)
    )
    missed = [
        domain
        for domain in target_tokens
        if abs(expected_tokens[domain] - target_tokens[domain]) > token_tolerance
    ]
    missed += [
        domain
        for domain in weights
        if domain not in target_tokens and weights[domain] > 0
    ]
    if missed:
        _log.warning("the mixture misses its targets for %s", ", ".join(missed))
    return Mixture(rates, target_tokens, expected_tokens, missed)


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies from 1 in a ``copy`` column.

    All input columns are preserved. If ``copy`` already exists, the new column is named ``_copy``.
    """
    sampled = mixture.rates.filter("copies > 0").select("doc_id", "version", "copies")
    joined, decision_col = join_decisions(docs, sampled)
    copy_number = explode(sequence(lit(1), col(decision_col).copies))
    return joined.withColumn(unique_column_name(docs, "copy"), copy_number).drop(
        decision_col
    )


class _RateOptimizer:
    """Accelerated projected gradient descent (Beck and Teboulle, 2009) over all sampling rates.

    The loss is the sum of squared residuals from the targets, each divided by its domain's token
    count. Weighting rate changes by each document's token count makes a step size of 1 safe. A
    document's gradient is then the dot product of its posteriors and one small vector per step, so
    those vectors are the entire state: each pass replays them instead of rewriting a rates table.
    """

    def __init__(
        self,
        memberships: DataFrame,
        domain_tokens: Sequence[float],
        targets: Sequence[float],
        start: float,
        max_rate: float,
    ) -> None:
        self._members = memberships
        self._start = float(start)
        self._max_rate = float(max_rate)
        self._masses = [max(tokens, 1e-9) for tokens in domain_tokens]
        self._targets = targets
        self.expected = self._previous = [start * tokens for tokens in domain_tokens]
        self._steps: list[list[float]] = []
        self._slow_steps, self._loss = 0, math.inf

    def has_settled(self, token_tolerance: float) -> bool:
        """Return whether the targets are met or the last step made negligible progress."""
        is_stalled = (
            self._steps
            and math.dist(self.expected, self._previous) <= token_tolerance / 100
        )
        return math.dist(self.expected, self._targets) <= token_tolerance or bool(
            is_stalled
        )

    def step(self) -> None:
        """Take one gradient step and recompute expected tokens in one pass over the documents."""
        domain_stats = list(
            zip(self._targets, self._masses, self.expected, self._previous)
        )
        loss = sum(
            (target - current) ** 2 / tokens
            for target, tokens, current, _ in domain_stats
        )
        # Momentum accumulates only while progress is slow, and resets after an overshoot.
        self._slow_steps = (
            self._slow_steps + 1 if self._loss / 10 < loss <= self._loss else 0
        )
        self._loss, momentum = loss, self._slow_steps / (self._slow_steps + 3)
        updates = [
            (target - current - momentum * (current - previous)) / tokens
            for target, tokens, current, previous in domain_stats
        ]
        self._steps.append([momentum, *updates])
        self._previous = self.expected
        _, *self.expected = _expected_token_totals(
            self._members, self.rate(), len(domain_stats)
        )

    def rate(self) -> Column:
        """Build the expression for a document's sampling rate after all steps so far."""

        def make_state(current: Column, previous: Column) -> Column:
            return struct(current.alias("now"), previous.alias("before"))

        def apply_step(state: Column, step: Column) -> Column:
            update = sum(
                col("posteriors")[k] * step[k + 1] for k in range(len(self._masses))
            )
            unclipped = state.now + step[0] * (state.now - state.before) + update
            return make_state(
                least(greatest(unclipped, lit(0.0)), lit(self._max_rate)), state.now
            )

        steps = from_json(lit(str(self._steps)), "array<array<double>>")
        initial_rate = lit(self._start)
        return aggregate(
            steps,
            make_state(initial_rate, initial_rate),
            apply_step,
            lambda state: state.now,
        )


def _compute_token_targets(
    domains: Sequence[str], domain_tokens: Sequence[float], weights: Mapping[str, float]
) -> list[float]:
    """Redistribute the weighted domains' tokens by weight, leaving other domains unchanged."""
    pooled_tokens = sum(
        tokens for domain, tokens in zip(domains, domain_tokens) if domain in weights
    )
    total_weight = sum(weights.get(domain, 0) for domain in domains) or 1
    return [
        pooled_tokens * weights[d] / total_weight if d in weights else n
        for d, n in zip(domains, domain_tokens)
    ]


def _words() -> Column:
    return regexp_extract_all("text", lit(r"\S+"), 0)


def _word_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("word"), lit(num_buckets)).alias("bucket")


def _elements(array_col: str, domains: Sequence[str]) -> list[Column]:
    return [col(array_col)[k] for k in range(len(domains))]


def _expected_token_totals(
    memberships: DataFrame, rate: Column, num_domains: int
) -> list[float]:
    """Return the expected token counts at ``rate``: the overall total, then one per domain."""
    with_tokens = memberships.withColumn("tokens", rate * col("rows") * col("n_tokens"))
    shares = [lit(1), *(col("posteriors")[k] for k in range(num_domains))]
    return _collect_sums(with_tokens, [col("tokens") * share for share in shares])


def _collect_sums(df: DataFrame, values: Sequence[Column]) -> list[float]:
    return [
        total or 0 for total in df.agg(F.count("*"), *map(F.sum, values)).first()[1:]
    ]
