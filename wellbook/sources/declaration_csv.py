"""Parse annual declaration files and validate them against the source schema.

Files arrive as numbered records (``file_id``, ``line_no``, ``record_text``), with the header on
line 0. Each header is converted to a list of field positions and joined to the records, so files
with different column orders are parsed together, regardless of how the records are partitioned.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    expr,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from wellbook.fluids import FLUIDS
from wellbook.functions.parsing import (
    csv_fields,
    parse_bigint,
    parse_double,
    parse_instant,
)
from wellbook.functions.rules import any_of, is_not_true, first_matching_label
from wellbook.operators.joins import lookup
from wellbook.settings import Scope
from wellbook.sources.schemas import (
    OPTIONAL_FIELD_YEAR,
    RECORD_FIELDS,
    SOURCE_FIELDS,
    in_scope,
)

# Rejection reason for records that can't be validated because the header is missing or invalid.
BAD_HEADER = "bad_header"

_PARSERS = {"bigint": parse_bigint, "double": parse_double, "timestamp": parse_instant}


def parse_header_layouts(files_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's field ``positions`` and header ``width`` (its column count).

    Both are null unless the header contains exactly the expected fields, once each, in any order.
    """
    header = csv_fields(regexp_replace("record_text", r"\A\uFEFF", ""))
    headers_df = lines.filter(col("line_no") == 0).select(
        "file_id", header.alias("names")
    )
    sorted_names = sort_array("names")
    is_valid = (sorted_names == lit(sorted(SOURCE_FIELDS))) | (
        (sorted_names == lit(sorted(RECORD_FIELDS)))
        & (col("anio") == OPTIONAL_FIELD_YEAR)
    )
    positions = transform(
        lit(list(RECORD_FIELDS)),
        lambda field: (array_position("names", field) - 1).cast("int"),
    )
    return files_df.join(headers_df, "file_id", "left").select(
        "file_id",
        col("anio").alias("file_year"),
        when(is_valid, positions).alias("positions"),
        when(is_valid, size("names")).alias("width"),
    )


def read_records(lines: DataFrame, layouts: DataFrame, scope: Scope) -> DataFrame:
    """Parse the records of the files in ``layouts``, with any rejection reason in ``fault``.

    Empty strings stay empty, other empty fields become null, and nothing is trimmed. Duplicate
    well-months are not checked here. A rejected record keeps its raw text in ``faulty_text``.
    """
    if "is_remainder" in lines.columns:
        lines = lines.filter(~col("is_remainder"))
    joined_df = lookup(lines.filter(col("line_no") != 0), layouts, ["file_id"])
    split_df = joined_df.withColumn("fields", csv_fields(col("record_text")))
    typed_df = split_df.withColumns(_parse_fields_by_type()).select(
        "*", *map(_typed_field, RECORD_FIELDS)
    )
    faulty_text = when(col("fault") != BAD_HEADER, col("record_text")).alias(
        "faulty_text"
    )
    validated_df = typed_df.withColumn("fault", _rejection_reason(scope))
    return validated_df.select(
        "file_id", "line_no", *RECORD_FIELDS, "fault", faulty_text
    )


# Cache the expressions below: they are large, and streaming needs them twice per micro-batch.
@cache
def _parse_fields_by_type() -> dict[str, Column]:
    """Parse the fields of each data type as a single array.

    With one expression per field, the generated method is too long for the JVM to compile.
    """
    return {
        f"{dtype}_values": transform(_raw_values_of_type(dtype), _PARSERS[dtype])
        for dtype in _PARSERS
    }


def _fields_of_type(dtype: str) -> list[str]:
    return [name for name in RECORD_FIELDS if RECORD_FIELDS[name] == dtype]


def _text(field: str) -> Column:
    return expr(f"get(fields, positions[{list(RECORD_FIELDS).index(field)}])")


def _raw_values_of_type(dtype: str) -> Column:
    return array(*map(_text, _fields_of_type(dtype)))


@cache
def _typed_field(field: str) -> Column:
    dtype = RECORD_FIELDS[field]
    if dtype in _PARSERS:
        return get(f"{dtype}_values", _fields_of_type(dtype).index(field)).alias(field)
    return _text(field).alias(field)


@cache
def _rejection_reason(scope: Scope) -> Column:
    def has_parse_error(dtype: str) -> Column:
        failures = zip_with(
            _raw_values_of_type(dtype),
            f"{dtype}_values",
            lambda raw, parsed: (raw != "") & parsed.isNull(),
        )
        return array_contains(failures, True)

    volumes = [col(fluid.source_field) for fluid in FLUIDS]
    has_valid_grain = (
        (col("anio") == col("file_year"))
        & col("mes").between(1, 12)
        & (col("idpozo") > 0)
    )
    return first_matching_label(
        {
            BAD_HEADER: isnull("width"),
            "malformed": is_not_true(size("fields") == col("width")),
            "bad_number": has_parse_error("bigint") | has_parse_error("double"),
            "bad_timestamp": has_parse_error("timestamp"),
            "bad_grain": is_not_true(has_valid_grain),
            "bad_volume": any_of(
                v.isNull() | (in_scope(scope) & (v < 0)) for v in volumes
            ),
        }
    )
