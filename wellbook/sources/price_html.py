"""Parse monthly benchmark quotes from saved HTML pages with a year-by-month table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    exists,
    flatten,
    get,
    lit,
    make_date,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    when,
)

from wellbook.functions.calendar import utc_date
from wellbook.functions.references import decode_plain_references
from wellbook.functions.reshape import by_fluid
from wellbook.functions.rules import is_not_true, first_matching_label
from wellbook.functions.text import is_full_match, strip
from wellbook.operators.ordered import top_n_per_group
from wellbook.sources.tables import ensure_parallelism

# Values the publisher uses for a month with no price.
_PLACEHOLDERS = ["", "-", "--", "NA", "W"]
_PRICE_PATTERN = r"\d+\.\d\d"
_RELEASE_DATE_PATTERN = r"Release Date:(?U:\s)*(\d{1,2}/\d{1,2}/\d{4})"

# Matches the rest of a tag, whose quoted attributes may contain '>'. Row and cell end tags are
# optional in HTML, so an element extends to the next tag that must close it.
_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>"""
_ROW_PATTERN = rf"(?i)<tr\b{_TAG_TAIL_PATTERN}((?:[^<]++|<(?!/?(?:tr|table)\b))*+)"
_CELL_PATTERN = rf"(?i)<td\b{_TAG_TAIL_PATTERN}((?:[^<]++|<(?!/?t[dh]\b))*+)"
_OTHER_MARKUP_PATTERN = (
    rf"(?is)<(?:!--.*?-->|/?(?!(?:table|t[rdh])\b)[a-z]{_TAG_TAIL_PATTERN})"
)


def parse_price_pages(pages: DataFrame) -> DataFrame:
    """Parse each distinct page's ``status``, ``released_on``, hash and, if valid, its ``quotes``.

    Quotes are structs of ``period`` and ``price``. One invalid cell rejects the whole page. Pages
    are parsed before deduplication to avoid shuffling HTML. Spark can't push filters down past the
    parsing, so pass in only the pages that are needed.
    """
    html = col("html")
    parsed_df = ensure_parallelism(pages).select(
        "page_id",
        "product",
        "source_url",
        "retrieved_at",
        sha2(html, 256).alias("source_sha256"),
        html.contains(by_fluid(lambda fluid: fluid.page_title, "product")).alias(
            "is_series"
        ),
        _parse_release_date(html).alias("released_on"),
        _parse_quotes(html).alias("quotes"),
    )
    quotes = col("quotes")
    released_on = col("released_on")
    rejection_rules = {
        "wrong_series": is_not_true(col("is_series")),
        "bad_price": exists(quotes, lambda quote: is_not_true(quote.price > 0)),
        "no_prices": size(quotes) == 0,
        "no_release_date": released_on.isNull(),
        "duplicate_month": size(array_distinct(quotes["period"])) < size(quotes),
        "released_after_retrieval": released_on > utc_date("retrieved_at"),
    }
    deduplicated_df = top_n_per_group(parsed_df, ["page_id"], ["retrieved_at"])
    validated_df = deduplicated_df.withColumn(
        "status", first_matching_label(rejection_rules, otherwise="ok")
    ).drop("is_series")
    return validated_df.withColumn("quotes", when(col("status") == "ok", quotes))


def get_valid_pages(pages: DataFrame) -> DataFrame:
    """Return the pages from :func:`parse_price_pages` whose status is 'ok'."""
    return parse_price_pages(pages).filter(col("status") == "ok")


def _parse_quotes(html: Column) -> Column:
    """Parse every table row with a year and twelve months; unparseable cells get a null price."""

    def extract_cells(row: Column) -> Column:
        return transform(regexp_extract_all(row, lit(_CELL_PATTERN)), _clean_cell_text)

    def parse_year_row(row: Column) -> Column:
        def parse_quote(text: Column, index: Column) -> Column:
            period = make_date(row[0].cast("int"), index + 1, lit(1))
            price = when(is_full_match(text, _PRICE_PATTERN), text.cast("double"))
            quote = struct(period.alias("period"), price.alias("price"))
            return when(~text.isin(_PLACEHOLDERS), quote)

        return array_compact(transform(F.slice(row, 2, 12), parse_quote))

    stripped_html = regexp_replace(html, _OTHER_MARKUP_PATTERN, "")
    rows = transform(
        regexp_extract_all(stripped_html, lit(_ROW_PATTERN)), extract_cells
    )
    year_rows = F.filter(
        rows, lambda row: (size(row) == 13) & is_full_match(get(row, 0), r"\d{4}")
    )
    return flatten(transform(year_rows, parse_year_row))


def _clean_cell_text(cell: Column) -> Column:
    """Decode a cell's HTML character references and trim it; plain numbers skip both steps."""
    return when(is_full_match(cell, r"[\d.]*+"), cell).otherwise(
        strip(decode_plain_references(cell))
    )


def _parse_release_date(html: Column) -> Column:
    date_text = regexp_extract(html, _RELEASE_DATE_PATTERN, 1)
    return regexp_replace(date_text, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2").try_cast("date")
