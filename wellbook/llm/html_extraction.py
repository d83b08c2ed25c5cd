"""Extract the main text of web pages with a recurrent block labeller.

The model follows Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling
model" (2020). A page is a sequence of leaf blocks. Each block is encoded from its tag path, hashed
words and structural features, and a bidirectional LSTM labels it using the whole page as context.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from wellbook.llm import arrays
from wellbook.llm.corpus import bounded_sample, text_or_empty
from wellbook.llm.html_blocks import ANCESTOR_DEPTH, Block, split_blocks
from wellbook.llm.logistic import sigmoid
from wellbook.llm.lstm import Adam, LstmPass, Parameters, init_lstm_parameters
from wellbook.llm.page_layouts import LabelledPage, generate_page, label_by_markup
from wellbook.llm.text import Texts, iter_chunks, decode
from wellbook.sources.tables import ensure_parallelism

# Dimensions of a block's path embedding, word embedding and structural (shape) features.
_PATH_WIDTH = 12
_WORD_WIDTH = 4
_SHAPE_WIDTH = 6 + 3 * ANCESTOR_DEPTH
_WORD_BUCKETS = 1 << 12
_HIDDEN_SIZE = 24
_BATCH_PAGES = 24


@dataclass(frozen=True)
class _Encoded:
    """A batch of pages encoded as flat arrays.

    ``lengths`` holds the number of blocks per page. ``path_counts`` and ``word_counts`` hold the
    number of path tokens and distinct words per block.
    """

    lengths: np.ndarray
    shapes: np.ndarray
    paths: np.ndarray
    path_counts: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray
    word_weights: np.ndarray

    @classmethod
    def of(
        cls, pages: Sequence[Sequence[Block]], vocabulary: Mapping[str, int]
    ) -> "_Encoded":
        blocks = list(chain.from_iterable(pages))
        path_ids = [
            [vocabulary[token] for token in _path_tokens(block) if token in vocabulary]
            for block in blocks
        ]
        texts = Texts([block.text for block in blocks])
        words = texts.words()
        hashes = texts.folded_hash(words.starts, words.ends)
        distinct_idx, _ = words.distinct(hashes)
        markup_features = [
            (block.link_share, block.closed, block.opened) for block in blocks
        ]
        link_shares, closed, opened = np.reshape(markup_features, (-1, 3)).T
        lengths = np.fromiter(map(len, pages), np.int64)
        shape_features = [
            np.minimum(np.log1p(words.counts), 5) - 2,
            np.isin(texts.points[texts.offsets[1:] - 2], list(map(ord, ".!?"))),
            *_ancestor_features(blocks, lengths, words.counts, link_shares),
            *(np.minimum(depth_change, 4) - 1 for depth_change in (closed, opened)),
            *(depth_change > 1 for depth_change in (closed, opened)),
        ]
        return cls(
            lengths,
            np.column_stack(shape_features).astype(np.float32),
            np.fromiter(chain.from_iterable(path_ids), np.int64),
            np.fromiter(map(len, path_ids), np.int64),
            hashes[distinct_idx].view(np.int64) & (_WORD_BUCKETS - 1),
            np.bincount(words.owners[distinct_idx], minlength=len(blocks)),
            # Smooth the weights so that a single or repeated word can't outweigh markup features.
            (1 / (words.counts[:, None] + 10)).astype(np.float32),
        )

    @classmethod
    def joined(cls, parts: Sequence["_Encoded"]) -> "_Encoded":
        return cls(
            *(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(cls))
        )


def _ancestor_features(
    blocks: Sequence[Block], lengths: np.ndarray, words: np.ndarray, links: np.ndarray
) -> list[np.ndarray]:
    """Compute each ancestor's share of the page's non-link words, link density and ``h1`` flag."""
    page_ids = arrays.lengths_to_segment_ids(lengths)
    ancestor_ids = np.array([block.ancestors for block in blocks], np.int64).reshape(
        -1, ANCESTOR_DEPTH
    )
    element_ids = np.unique(
        page_ids[:, None] << 32 | ancestor_ids, return_inverse=True
    )[1].ravel()
    # Short ancestor lists are padded with the root id; mask the repeats to avoid double counting.
    is_first_occurrence = np.diff(ancestor_ids, prepend=-1) != 0

    def sum_by_ancestor(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(element_ids, (values[:, None] * is_first_occurrence).ravel())
        return sums[element_ids].reshape(ancestor_ids.shape)

    non_link_words = words * (1 - links)
    return [
        2
        * np.sqrt(
            sum_by_ancestor(non_link_words)
            / (np.bincount(page_ids, non_link_words)[page_ids, None] + 1)
        )
        - 1,
        2 * sum_by_ancestor(words * links) / np.maximum(sum_by_ancestor(words), 1),
        sum_by_ancestor(np.array([block.tag == "h1" for block in blocks])) > 0,
    ]


def _path_tokens(block: Block) -> list[str]:
    return [f"<{block.tag}>", *sorted(block.path)]


class BlockLabeller:
    """Bidirectional LSTM block classifier. Tags and classes not seen in training are ignored."""

    def __init__(
        self, pages: Sequence[LabelledPage], steps: int = 700, seed: int = 0
    ) -> None:
        """Minimise the log loss over random mini-batches, with linear learning rate decay."""
        path_tokens = {
            token
            for page in pages
            for block in page.blocks
            for token in _path_tokens(block)
        }
        self._names = {token: index for index, token in enumerate(sorted(path_tokens))}
        rng = np.random.default_rng(seed)
        input_size = _PATH_WIDTH + _WORD_WIDTH + _SHAPE_WIDTH
        parameters = {
            "paths": np.zeros((len(path_tokens), _PATH_WIDTH)),
            "words": np.zeros((_WORD_BUCKETS, _WORD_WIDTH)),
            **init_lstm_parameters(input_size, _HIDDEN_SIZE, rng),
            "output": rng.normal(0, 0.3, 2 * _HIDDEN_SIZE + input_size),
            "output_bias": np.zeros(1),
        }
        self._parameters = {
            name: value.astype(np.float32) for name, value in parameters.items()
        }

        encoded = [_Encoded.of([page.blocks], self._names) for page in pages]
        sampling_probs = np.array([page.weight for page in pages]) / sum(
            page.weight for page in pages
        )
        optimiser = Adam(self._parameters)
        for step, batch_idx in enumerate(
            rng.choice(len(pages), (steps, _BATCH_PAGES), p=sampling_probs)
        ):
            labels = np.concatenate([pages[i].is_main for i in batch_idx]).astype(
                np.float32
            )
            gradients = self._gradients(
                _Encoded.joined([encoded[i] for i in batch_idx]), labels
            )
            optimiser.step(gradients, rate=0.03 * (1 - step / steps))

    def main_texts(self, html_pages: Sequence[str]) -> list[str]:
        """Classify the blocks of each HTML page and join its main-content blocks with spaces."""
        pages = [split_blocks(html, self._names) for html in html_pages]
        is_main = iter(self._forward(_Encoded.of(pages, self._names))[0] > 0)
        return [
            " ".join([block.text for block in page if next(is_main)]) for page in pages
        ]

    def _forward(self, pages: _Encoded) -> tuple[np.ndarray, np.ndarray, LstmPass]:
        def embed(
            table_name: str, token_ids: np.ndarray, counts: np.ndarray
        ) -> np.ndarray:
            vectors = self._parameters[table_name].take(token_ids, axis=0)
            return arrays.segment_sums(
                vectors, arrays.lengths_to_offsets(counts), np.float32
            )

        path_embeddings = embed("paths", pages.paths, pages.path_counts)
        word_embeddings = (
            embed("words", pages.words, pages.word_counts) * pages.word_weights
        )
        inputs = np.hstack([path_embeddings, word_embeddings, pages.shapes])
        lstm = LstmPass(self._parameters, inputs, pages.lengths)
        features = np.hstack([lstm.outputs, inputs])
        return (
            features @ self._parameters["output"] + self._parameters["output_bias"],
            features,
            lstm,
        )

    def _gradients(self, pages: _Encoded, labels: np.ndarray) -> Parameters:
        def scatter_add(
            size: int,
            token_ids: np.ndarray,
            counts: np.ndarray,
            block_grads: np.ndarray,
        ):
            columns = [
                np.bincount(token_ids, np.repeat(grad, counts), size)
                for grad in block_grads.T
            ]
            return np.column_stack(columns).astype(np.float32)

        logits, features, lstm = self._forward(pages)
        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_features = np.outer(d_logits, self._parameters["output"])
        d_states, d_skip = np.hsplit(d_features, [2 * _HIDDEN_SIZE])
        d_inputs, gradients = lstm.backward(d_states)
        d_paths, d_words, _ = np.hsplit(d_inputs + d_skip, [_PATH_WIDTH, -_SHAPE_WIDTH])
        d_words = d_words * pages.word_weights
        return {
            **gradients,
            "paths": scatter_add(
                len(self._names), pages.paths, pages.path_counts, d_paths
            ),
            "words": scatter_add(
                _WORD_BUCKETS, pages.words, pages.word_counts, d_words
            ),
            "output": d_logits @ features,
            "output_bias": d_logits.sum(keepdims=True),
        }


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 300,
    max_page_bytes: int = 250_000,
    max_page_blocks: int = 400,
    layouts: int = 3000,
) -> BlockLabeller:
    """Train on up to ``max_pages`` pages from the ``html`` column and ``layouts`` synthetic pages.

    Training runs on the driver, so only pages within ``max_page_bytes`` and ``max_page_blocks``
    are sampled; extraction has no such limits. No labels are needed (see
    :mod:`wellbook.llm.page_layouts`). If you have labels, pass them to :class:`BlockLabeller`
    instead. Synthetic pages reuse the sampled text, or placeholder text if no pages are usable.
    """
    small_pages = pages.select(text_or_empty("html")).filter(
        octet_length("html") <= max_page_bytes
    )
    sampled_html = decode(
        bounded_sample(small_pages, "html", max_pages).toArrow()["html"]
    )
    eligible_html = [
        html
        for html in sampled_html
        if len(split_blocks(html, known=())) <= max_page_blocks
    ]
    parsed_pages = list(map(split_blocks, eligible_html))
    labelled_pages = list(filter(None, map(label_by_markup, parsed_pages)))
    texts = [
        block.text
        for blocks in parsed_pages
        for block in blocks
        if not block.link_share
    ]
    paragraphs = texts or [
        "Lorem ipsum dolor sit amet. " * count for count in range(1, 20)
    ]
    synthetic_pages = [generate_page(paragraphs, seed) for seed in range(layouts)]
    # Weight real pages to make up a third of the training samples, regardless of their count.
    real_pages = [
        page._replace(weight=layouts / 2 / len(labelled_pages))
        for page in labelled_pages
    ]
    return BlockLabeller([*real_pages, *synthetic_pages])


def extract_main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space in page order. Null or empty HTML and all-boilerplate pages produce an empty
    string. A block with a probability of exactly 0.5 is treated as boilerplate. Duplicate rows are
    preserved, and empty input produces no rows. No shuffle is required.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "html"):
            texts = model.main_texts(decode(chunk["html"]))
            yield chunk.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    html_df = ensure_parallelism(pages.select("page_id", "url", text_or_empty("html")))
    return html_df.mapInArrow(
        extract_batches, html_df.drop("html").schema.add("text", "string")
    )
