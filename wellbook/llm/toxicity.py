"""Detect toxic passages as maximum-scoring segments, and use them to score documents.

Each token is scored by its log-odds of coming from a toxic rather than a clean document. Neutral
tokens score slightly below zero, so abuse stands out as a segment with a high sum, regardless of
the length of the surrounding text. Extreme-value theory gives the null distribution of segment
scores for a text of that length, and the surprisal of a document's segments is calibrated into a
probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
)

from wellbook.llm import arrays
from wellbook.llm.corpus import (
    select_id_and_text,
    checkpoint_to_storage,
    sample_training_data,
)
from wellbook.llm.logistic import fit_lasso, sigmoid
from wellbook.llm.segments import ExtremeValues, find_maximal_segments
from wellbook.llm.text import Texts, TokenSpans, iter_chunks
from wellbook.operators.joins import lookup
from wellbook.sources.tables import ensure_parallelism

MIN_TOXICITY = 0.5

_NUM_FOLDS = 5
_STEM_LENGTH = 5
# Strength of the Dirichlet priors, as a pseudo-count of tokens.
_PRIOR_TOKENS = 2.0
# A token gets its own score if it reaches these log-odds and passes a G-test (p < 1e-5).
_MIN_LOG_ODDS = 2.0
_MIN_G_STATISTIC = 20.0


@dataclass(frozen=True)
class Segments:
    """The maximal segments of a batch of texts; ``tokens`` is the token count of each text."""

    tokens: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Log-odds by word, with a fallback by stem for unseen words and a default for neutral ones."""

    words: arrays.HashTable
    stems: arrays.HashTable
    ordinary: float

    def segments(self, texts: Texts) -> Segments:
        """Find the maximal segments of each full text, with offsets in code points."""
        tokens, word_hashes, stem_hashes = _tokenize_and_hash(texts)
        scores = self.words.get(word_hashes, self.stems.get(stem_hashes, self.ordinary))
        hits = np.flatnonzero(scores > 0)
        spans = []
        for run_start, run_length in zip(*arrays.find_equal_runs(tokens.owners[hits])):
            positions = hits[run_start : run_start + run_length]
            neutral_counts = positions - positions[0] - np.arange(run_length)
            sum_after = np.cumsum(scores[positions]) + neutral_counts * self.ordinary
            sum_before = sum_after - scores[positions]
            for i, j in find_maximal_segments(sum_before.tolist(), sum_after.tolist()):
                spans.append((positions[i], positions[j], sum_after[j] - sum_before[i]))
        spans = np.array(spans, [("first", int), ("last", int), ("score", float)])
        text_indices = tokens.owners[spans["first"]]
        starts = tokens.starts[spans["first"]]
        ends = tokens.ends[spans["last"]]
        offsets = texts.offsets[text_indices]
        return Segments(
            tokens.counts,
            text_indices,
            starts - offsets,
            ends - offsets,
            spans["score"],
        )


def _tokenize_and_hash(texts: Texts) -> tuple[TokenSpans, np.ndarray, np.ndarray]:
    tokens = texts.terms()
    stem_ends = np.minimum(tokens.starts + _STEM_LENGTH, tokens.ends)
    return tokens, *(
        texts.folded_hash(tokens.starts, ends) for ends in (tokens.ends, stem_ends)
    )


def fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Fit one lexicon per held-out ``fold``, followed by a final one on all examples.

    A stem's prior is the corpus base rate, and a word's prior is its stem's rate if that stem is
    predictive. This catches rare forms of an insult, while a frequent harmless word has enough
    observations to override the prior. Counting and significance testing run in Spark, and only the
    selected stems and words are collected to the driver.
    """
    counts = checkpoint_to_storage(_count_words(examples))
    totals = counts.agg(
        *[F.sum(col("cells")[cell]) for cell in range(2 * _NUM_FOLDS)]
    ).first()
    totals = np.reshape([total or 0 for total in [*totals, 0, 0]], (-1, 2))
    totals = totals.sum(axis=0) - totals + 1.0

    def train_count(fold: int, label: int) -> Column:
        return sum(
            col("cells")[2 * other + label]
            for other in range(_NUM_FOLDS)
            if other != fold
        )

    pairs = [
        array(train_count(fold, 0), train_count(fold, 1))
        for fold in range(_NUM_FOLDS + 1)
    ]
    words = counts.select(
        "word", "stem", posexplode(array(pairs)).alias("fold", "pair")
    )
    words = words.selectExpr(
        "fold", "word", "stem", "pair[0] as clean", "pair[1] as toxic"
    )
    base_rate = lit((totals[:, 1] / totals.sum(axis=1)).tolist())[col("fold")]

    stems = words.groupBy("fold", "stem").agg(
        *[F.sum(n).alias(n) for n in ("clean", "toxic")]
    )
    stems = stems.withColumn("share", _posterior(base_rate)).withColumn(
        "odds", _log_odds(base_rate)
    )
    has_high_odds = col("odds") >= _MIN_LOG_ODDS
    stems = checkpoint_to_storage(
        stems.filter(has_high_odds & _is_significant(base_rate))
    )
    priors = stems.selectExpr("fold", "stem", "share as prior")
    words = lookup(words, priors, ["fold", "stem"], "left")
    words = words.withColumn("share", _posterior(coalesce("prior", base_rate)))
    has_stem_prior = isnotnull("prior")
    words = words.withColumn("odds", _log_odds(base_rate))
    word_table = words.filter(
        has_stem_prior | (has_high_odds & _is_significant(base_rate))
    ).toArrow()
    stem_table = stems.toArrow()

    def build_lexicon(fold: int) -> Lexicon:
        fold_words, fold_stems = (
            table.filter(pc.field("fold") == fold) for table in (word_table, stem_table)
        )
        log_odds = fold_words["odds"].to_numpy()
        is_toxic = log_odds >= _MIN_LOG_ODDS
        toxic_word_counts = [
            fold_words[name].to_numpy()[is_toxic].sum() for name in ("clean", "toxic")
        ]
        neutral_score = min(
            float(np.diff(np.log(1 - toxic_word_counts / totals[fold]))[0]), -1e-3
        )
        return Lexicon(
            arrays.HashTable(
                _to_uint64(fold_words["word"]),
                np.where(is_toxic, log_odds, neutral_score),
            ),
            arrays.HashTable(
                _to_uint64(fold_stems["stem"]), fold_stems["odds"].to_numpy()
            ),
            neutral_score,
        )

    return [build_lexicon(fold) for fold in range(_NUM_FOLDS + 1)]


def _to_uint64(hashes: pa.ChunkedArray) -> np.ndarray:
    return hashes.to_numpy().view(np.uint64)


def _posterior(prior: Column) -> Column:
    """Return the posterior mean of the fraction of a token's occurrences that are toxic."""
    toxic_count = col("toxic")
    return (toxic_count + _PRIOR_TOKENS * prior) / (
        col("clean") + toxic_count + _PRIOR_TOKENS
    )


def _log_odds(base_rate: Column) -> Column:
    return log(col("share") / base_rate) - log((1 - col("share")) / (1 - base_rate))


def _is_significant(base_rate: Column) -> Column:
    total_count = greatest(col("clean") + col("toxic"), lit(1))
    terms = [
        col(name) * log(greatest(name, lit(1)) / (total_count * expected_rate))
        for name, expected_rate in (("clean", 1 - base_rate), ("toxic", base_rate))
    ]
    return 2 * sum(terms) >= _MIN_G_STATISTIC


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the distribution of its segment scores in clean text, and a logistic calibration."""

    lexicon: Lexicon
    chance: ExtremeValues
    intercept: float
    slope: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 40_000
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` on the full text of up to ``max_rows`` training documents.

    Held-out documents are excluded. Calibration scores each example with an out-of-fold lexicon.
    If either class has no examples, every text scores the smoothed fraction of toxic examples.
    """
    examples = checkpoint_to_storage(
        _deduplicate_examples(sample_training_data(docs, labels, "toxic", max_rows))
    )
    *fold_lexicons, final_lexicon = fit_lexicons(examples)

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(fold_lexicons):
                for chunk in iter_chunks([batch.filter(pc.equal(batch["fold"], fold))]):
                    segments = lexicon.segments(Texts.of(chunk["text"]))
                    peaks = arrays.build_struct_lists(
                        segments.owners, len(chunk), score=segments.scores
                    )
                    columns = {
                        "label": chunk["label"],
                        "tokens": segments.tokens,
                        "peaks": peaks,
                    }
                    yield pa.record_batch(columns)

    scored = examples.mapInArrow(
        score_out_of_fold, "label int, tokens long, peaks array<struct<score:double>>"
    )
    is_toxic, token_counts, peaks = (
        column.combine_chunks() for column in scored.toArrow().columns
    )
    is_toxic = is_toxic.to_numpy() == 1
    token_counts = token_counts.to_numpy()
    text_indices = arrays.lengths_to_segment_ids(peaks.value_lengths().to_numpy())
    scores = peaks.flatten().field("score").to_numpy()

    null_model = ExtremeValues.fit(
        scores[~is_toxic[text_indices]], token_counts[~is_toxic].sum(), _MIN_LOG_ODDS
    )
    evidence = _evidence(null_model, token_counts, text_indices, scores)
    intercept, (slope,) = fit_lasso(evidence[:, None], is_toxic, penalty=0.5)
    return ToxicityModel(final_lexicon, null_model, intercept, float(slope))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the toxic ``passages``.

    A passage has ``start`` and exclusive ``end`` in code points, its ``log_odds``, and a
    ``p_value`` of at most ``significance``. A null or empty text has no passages and scores the
    same as any text without toxic tokens. Ties between segments go to the shortest. Duplicate rows
    are preserved, and empty input gives empty output. Scoring requires no shuffle.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            segments = model.lexicon.segments(Texts.of(chunk["text"]))
            evidence = _evidence(
                model.chance, segments.tokens, segments.owners, segments.scores
            )
            p_values = model.chance.p_values(
                segments.scores, segments.tokens[segments.owners]
            )
            is_significant = p_values <= significance
            passages = arrays.build_struct_lists(
                segments.owners[is_significant],
                len(chunk),
                start=segments.starts[is_significant],
                end=segments.ends[is_significant],
                log_odds=segments.scores[is_significant],
                p_value=p_values[is_significant],
            )
            scores = sigmoid(model.intercept + model.slope * evidence)
            columns = {"doc_id": chunk["doc_id"], "score": scores, "passages": passages}
            yield pa.record_batch(columns)

    passage_type = "struct<start: long, end: long, log_odds: double, p_value: double>"
    schema = f"doc_id long, score double, passages array<{passage_type}>"
    return ensure_parallelism(select_id_and_text(docs)).mapInArrow(
        score_batches, schema
    )


def _evidence(
    null_model: ExtremeValues,
    token_counts: np.ndarray,
    text_indices: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    """Sum the positive surprisal of each text's segments and apply ``log1p``."""
    surprisal = np.maximum(null_model.surprise(scores, token_counts[text_indices]), 0)
    return np.log1p(np.bincount(text_indices, surprisal, minlength=len(token_counts)))


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate examples by label and MinHash of their shingles, and assign them to folds.

    Otherwise every rare word in a heavily duplicated toxic text would look significant.
    """

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, hashes = Texts.of(chunk["text"]).shingles(5)
            min_hashes = np.full(len(chunk), np.iinfo(np.int64).max)
            np.minimum.at(min_hashes, shingles.owners, hashes.view(np.int64))
            yield chunk.append_column("family", pa.array(min_hashes))

    return (
        sample.withColumn("label", (col("label").cast("int") == 1).cast("int"))
        .mapInArrow(add_minhash, "doc_id long, text string, label int, family long")
        .groupBy("family", "label")
        .agg(min_by("text", "doc_id").alias("text"))
        .select("label", pmod("family", lit(_NUM_FOLDS)).alias("fold"), "text")
    )


def _count_words(examples: DataFrame) -> DataFrame:
    """Compute each ``word``'s document frequency, as a ``cells`` array indexed by fold and label."""

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens, words, stems = _tokenize_and_hash(Texts.of(chunk["text"]))
            unique_idx, _ = tokens.distinct(words)
            cells = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
            hashes = {
                "word": words[unique_idx].view(np.int64),
                "stem": stems[unique_idx].view(np.int64),
            }
            yield pa.record_batch({**hashes, "cell": cells[tokens.owners[unique_idx]]})

    cell_counts = array(
        [count_if(col("cell") == cell).cast("int") for cell in range(2 * _NUM_FOLDS)]
    )
    occurrences = examples.mapInArrow(extract_words, "word long, stem long, cell long")
    return occurrences.groupBy("word", "stem").agg(cell_counts.alias("cells"))
