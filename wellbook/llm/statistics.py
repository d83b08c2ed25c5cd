"""Document-level text statistics used by the quality operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, greatest, lit, log1p

from wellbook.llm import arrays
from wellbook.llm.text import DIGIT, LETTER, UPPER, Texts, TokenSpans, iter_chunk_bounds

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"

COUNT_FIELDS = (
    "n_words word_chars n_short_words n_distinct_words n_repeat_words n_lines n_dup_lines "
    "n_symbols n_letters n_upper n_digits n_full_stops"
).split()


def text_counts(text: Column) -> Column:
    """Return word, line and character counts as a struct with the fields in ``COUNT_FIELDS``.

    Words are split on ASCII whitespace, and characters are code points. All counts are 0 for null
    text. Words, n-grams and lines are compared by exact match.

    - ``n_short_words``: words with at most three characters.
    - ``n_full_stops``: words that end with a period.
    - ``n_repeat_words``: words covered by a trigram that occurs at least twice in the text.
    - ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line.
    """

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_FIELDS))
    def count_texts(texts: pa.Array) -> pa.Array:
        chunk_counts = [
            _count(Texts.of(texts.slice(*bounds)))
            for bounds in iter_chunk_bounds(texts)
        ]
        columns = [
            np.concatenate([counts[name] for counts in chunk_counts])
            for name in COUNT_FIELDS
        ]
        return pa.StructArray.from_arrays(columns, COUNT_FIELDS)

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it in each filter.
    return count_texts.asNondeterministic()(text)


def text_features(counts: Column) -> dict[str, Column]:
    """Derive normalized features from :func:`text_counts`. Ratios with a zero denominator are 0."""

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    n_non_alnum = counts.word_chars - counts.n_letters - counts.n_digits
    return {
        "log_words": log1p(counts.n_words),
        "word_length": safe_ratio(counts.word_chars, counts.n_words),
        "short_word_share": safe_ratio(counts.n_short_words, counts.n_words),
        "distinct_word_share": safe_ratio(counts.n_distinct_words, counts.n_words),
        "repeat_word_share": safe_ratio(counts.n_repeat_words, counts.n_words),
        "full_stop_share": safe_ratio(counts.n_full_stops, counts.n_words),
        "dup_line_share": safe_ratio(counts.n_dup_lines, counts.n_lines),
        "symbol_share": safe_ratio(counts.n_symbols, counts.word_chars),
        "upper_share": safe_ratio(counts.n_upper, counts.word_chars),
        "digit_share": safe_ratio(counts.n_digits, counts.word_chars),
        "mark_share": safe_ratio(n_non_alnum, counts.word_chars),
    }


def _count(texts: Texts) -> dict[str, np.ndarray]:
    words = texts.words()
    lengths = words.ends - words.starts
    word_ids = texts.identities(words)
    starts, ends = arrays.find_true_runs(texts.points != ord("\n"))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    lines = texts.tokens(starts[has_word], ends[has_word])
    is_symbol = np.logical_or.reduce(
        [texts.points == ord(symbol) for symbol in SYMBOLS]
    )
    return {
        "n_words": words.counts,
        "word_chars": arrays.segment_sums(lengths, words.offsets),
        "n_short_words": arrays.segment_sums(lengths <= 3, words.offsets),
        "n_distinct_words": _count_distinct_tokens(words, word_ids),
        "n_repeat_words": _find_repeated_ngram_words(words, word_ids, width=3),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts
        - _count_distinct_tokens(lines, texts.identities(lines)),
        "n_symbols": arrays.segment_sums(is_symbol, texts.offsets),
        "n_letters": arrays.segment_sums(texts.classes & LETTER > 0, texts.offsets),
        "n_upper": arrays.segment_sums(texts.classes & UPPER > 0, texts.offsets),
        "n_digits": arrays.segment_sums(texts.classes & DIGIT > 0, texts.offsets),
        "n_full_stops": arrays.segment_sums(
            texts.points[words.ends - 1] == ord("."), words.offsets
        ),
    }


def _count_distinct_tokens(tokens: TokenSpans, token_ids: np.ndarray) -> np.ndarray:
    is_first_occurrence = np.diff(np.maximum.accumulate(token_ids), prepend=-1)
    return arrays.segment_sums(is_first_occurrence, tokens.offsets)


def _find_repeated_ngram_words(
    words: TokenSpans, word_ids: np.ndarray, width: int
) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram of ``width`` words.

    N-grams are extended one word at a time, pruning those that no longer occur at least twice.
    """
    starts = np.flatnonzero(words.remaining >= width)
    ngram_ids = word_ids[starts]
    for step in range(width):
        if step:
            ngram_ids = arrays.factorize(
                ngram_ids * len(word_ids) + word_ids[starts + step]
            )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(width)] = True
    return arrays.segment_sums(is_covered, words.offsets)
