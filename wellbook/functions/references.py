"""HTML character references, decoded with built-in functions."""

import html
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    length,
    lit,
    lpad,
    map_from_arrays,
    regexp_extract,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

# The HTML5 names of ASCII characters and of white space; some may lack their semicolon.
_NAMED_ENTITIES = {
    name: text for name, text in html5.items() if text.isascii() or text.isspace()
}
# Control characters that a reference may name but that stand for no text at all.
_DROPPED_CODE_POINTS = [
    number for number in range(0xA0) if not html.unescape(f"&#{number};")
]
_ENTITY_NAME_PATTERN = "|".join(sorted(_NAMED_ENTITIES, key=len, reverse=True))
_REFERENCE_PATTERN = rf"\A&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|{_ENTITY_NAME_PATTERN})"


def decode_plain_references(text: Column) -> Column:
    """Decode the references that plain text such as a number can be written with.

    These are all that stand for ASCII characters or white space. Others may stay as they are.
    """

    def decode(piece: Column) -> Column:
        reference = regexp_extract(piece, _REFERENCE_PATTERN, 1)
        named = map_from_arrays(
            lit(list(_NAMED_ENTITIES)), lit(list(_NAMED_ENTITIES.values()))
        )
        decoded = coalesce(
            try_element_at(named, reference), _decode_numeric_reference(reference)
        )
        return coalesce(concat(decoded, substr(piece, length(reference) + 2)), piece)

    pieces = transform(split(text, "(?=&)"), decode)
    return when(text.contains("&"), array_join(pieces, "")).otherwise(text)


def _decode_numeric_reference(reference: Column) -> Column:
    decimal = regexp_extract(reference, r"\A#([0-9]+)", 1)
    hexadecimal = conv(regexp_extract(reference, r"\A#[xX]0*(\w{1,4});?\z", 1), 16, 10)
    number = coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    # The numbers in between stand for Windows-1252 punctuation, and the next ones for surrogates.
    is_itself = number.between(1, 0x7F) | number.between(0xA0, 0xD7FF)
    character = F.decode(unhex(lpad(F.hex(number), 4, "0")), "UTF-16BE")
    return when(number.isin(_DROPPED_CODE_POINTS), "").when(is_itself, character)
