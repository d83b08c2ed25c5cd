"""Normalize texts into templates by replacing numbers, units and names with typed placeholders.

"Mia ran 12 km in 3 hours" and "Tom Lee ran 7.5 miles in two days" share a template. Case and
punctuation are ignored. Because masking is lossy and names are detected only by capitalization,
each text has three views: verbatim, with quantities masked, and with quantities and names masked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from wellbook.llm import arrays
from wellbook.llm.text import DIGIT, LETTER, UPPER, SubstringHashes, Texts, TokenSpans

WORD, NUMBER, UNIT, NAME, _NEVER_A_NAME = range(5)
TYPE_BITS = 0b11
# Token types masked in each view.
MASKING_VIEWS = ((), (NUMBER, UNIT), (NUMBER, UNIT, NAME))

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, currency and a few others. Plurals with "s" also match.
_UNIT_WORDS = """
    mm cm m km meter metre centimeter centimetre kilometer kilometre inch inches ft foot feet
    yard mile mg g kg gram kilogram ton tonne oz ounce lb pound ml l liter litre cup pint quart
    gallon s sec second min minute h hr hour day week month year mph kph
    cent dollar euro yen usd eur gbp percent degree watt volt joule calorie acre hectare
""".split()
_UNIT_SYMBOLS = "$%°£¥€"
# English words that often begin a sentence, so capitalization does not indicate a name.
_SENTENCE_STARTERS = """
    a an the this that these those there each every all some i you he she it we they his her their
    how what when where which who why if then and but or so as at by for from in of on to with
    after before is are was were do does did can will find calculate compute given let suppose
""".split()
# Characters that delimit a sentence, line or quotation.
_SENTENCE_DELIMITERS = '\n!".:;?«»“”。！：？'
# Code point ranges of scripts written without spaces: Thai and Lao, Burmese, Khmer, kana, and Han.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
]

_SYMBOL_CLASS = LETTER | DIGIT

# How a token span aligns with sentence and text boundaries.
ANYWHERE, OWN_SENTENCE, WHOLE_TEXT = range(3)


@dataclass(frozen=True)
class Template:
    """One masking view of a batch of texts.

    ``values`` is 0 for unmasked tokens. For a placeholder it is a hash of the masked tokens, with
    the token type in ``TYPE_BITS``. Token spans are given by start and exclusive end indices.
    """

    view: int
    texts: Texts
    tokens: TokenSpans
    symbols: np.ndarray
    values: np.ndarray

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the window starting at each token. Windows that cross a text boundary are invalid."""
        return arrays.window_hashes(self.symbols + np.uint64(self.view), width)

    @cached_property
    def run_hashes(self) -> SubstringHashes:
        """Hasher for token spans of any length."""
        return SubstringHashes(self.symbols + np.uint64(self.view))

    def standing(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Classify each span as a whole text, bounded by sentence delimiters, or neither."""
        delimiters = np.flatnonzero(
            np.isin(self.texts.points, list(map(ord, _SENTENCE_DELIMITERS)))
        )
        start_ranks, end_ranks = np.searchsorted(
            delimiters, [self.tokens.starts, self.tokens.ends]
        )
        boundary_types = np.pad(
            np.where(start_ranks[1:] > end_ranks[:-1], OWN_SENTENCE, ANYWHERE), 1
        )
        boundary_types[self.tokens.offsets] = WHOLE_TEXT
        return np.minimum(boundary_types[starts], boundary_types[ends])

    def slot_patterns(self) -> np.ndarray:
        """Hash each text's placeholder pattern: their positions and which ones share a value."""
        text_indices = self.tokens.owners
        offsets = self.tokens.offsets
        keys = arrays.mix64(self.values) + text_indices.view(np.uint64)
        _, first_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        first_positions = (first_indices[inverse] - offsets[text_indices] + 1) * (
            self.values > 0
        )
        return SubstringHashes(first_positions.view(np.uint64))(
            offsets[:-1], offsets[1:]
        )


def build_templates(texts: Texts) -> Iterator[Template]:
    """Yield a template per view, merging same-type placeholders at most one character apart."""
    tokens, hashes, types = _tokenize_with_types(texts)
    is_continuation = np.zeros(len(types), bool)
    is_continuation[1:] = (types[1:] == types[:-1]) & (
        tokens.starts[1:] - tokens.ends[:-1] <= 1
    )
    is_continuation[tokens.offsets[:-1][tokens.counts > 0]] = False
    for view, masked_types in enumerate(MASKING_VIEWS):
        is_masked = np.isin(np.arange(NAME + 1), masked_types)[types]
        group_starts = np.flatnonzero(~(is_masked & is_continuation))
        symbols = np.where(is_masked, types * arrays.GOLDEN_GAMMA, hashes)[group_starts]
        values = (
            np.add.reduceat(hashes, group_starts) << np.uint64(2) | types[group_starts]
        ) * is_masked[group_starts]
        merged_tokens = texts.tokens(
            tokens.starts[group_starts], np.maximum.reduceat(tokens.ends, group_starts)
        )
        yield Template(view, texts, merged_tokens, symbols, values)


def _tokenize_with_types(texts: Texts) -> tuple[TokenSpans, np.ndarray, np.ndarray]:
    """Split texts into words, numbers and unit symbols, and return their spans, hashes and types.

    In scripts written without spaces, each letter is a separate token.
    """
    code_points = texts.points
    classes = texts.classes & (LETTER | DIGIT)
    between_digits = (
        np.flatnonzero((classes[:-2] == DIGIT) & (classes[2:] == DIGIT)) + 1
    )
    classes[
        between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
    ] = DIGIT
    classes[
        np.logical_or.reduce([code_points == ord(symbol) for symbol in _UNIT_SYMBOLS])
    ] = _SYMBOL_CLASS
    candidates = np.flatnonzero(code_points >= _UNSPACED_SCRIPT_RANGES[0][0])
    is_unspaced = (
        np.searchsorted(
            np.ravel(_UNSPACED_SCRIPT_RANGES), code_points[candidates], "right"
        )
        % 2
        == 1
    )
    unspaced_letters = candidates[is_unspaced & (classes[candidates] == LETTER)]
    classes[unspaced_letters] = _SYMBOL_CLASS + 1 + unspaced_letters % 2
    starts, lengths = arrays.find_equal_runs(classes)
    is_token = classes[starts] > 0
    tokens = texts.tokens(starts[is_token], (starts + lengths)[is_token])

    hashes = texts.folded_hash(tokens.starts, tokens.ends)
    classes = classes[tokens.starts]
    lexicon_types = _build_word_type_table().get(hashes, WORD)
    is_number = (classes == DIGIT) | (lexicon_types == NUMBER)
    follows_number = np.roll(is_number & (tokens.remaining > 1), 1)
    is_unit = (classes == _SYMBOL_CLASS) | ((lexicon_types == UNIT) & follows_number)
    is_name = (texts.classes[tokens.starts] & UPPER > 0) & (
        lexicon_types != _NEVER_A_NAME
    )
    types = np.select([is_number, is_unit, is_name], [NUMBER, UNIT, NAME], WORD)
    return tokens, hashes, types.astype(np.uint8)


@cache
def _build_word_type_table() -> arrays.HashTable:
    types = {
        **dict.fromkeys([*_UNIT_WORDS, *(f"{unit}s" for unit in _UNIT_WORDS)], UNIT),
        **dict.fromkeys(_NUMBER_WORDS, NUMBER),
        **dict.fromkeys(_SENTENCE_STARTERS, _NEVER_A_NAME),
    }
    lexicon = Texts(list(types))
    hashes = lexicon.folded_hash(lexicon.offsets[:-1], lexicon.offsets[1:] - 1)
    return arrays.HashTable(hashes, np.array(list(types.values()), np.uint8))
