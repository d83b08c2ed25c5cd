"""Test helpers and factories for synthetic input rows. Rows are valid unless overridden."""

import csv
import hashlib
import io
import itertools
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellbook.fluids import GAS, OIL
from wellbook.settings import DEFAULTS, MonthWindow, Settings
from wellbook.sources.schemas import SCHEMAS, SOURCE_FIELDS
from wellbook.sources.tables import Tables

NOW = DEFAULTS.now
SOURCE_HASH = "ab" * 32

_FLUIDS = {"oil": OIL, "gas": GAS}
_id_counter = itertools.count(1)


def month(text: str) -> date:
    """Parse YYYY-MM as the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def ago(**duration: float) -> datetime:
    """Return the default run time minus the given duration."""
    return NOW - timedelta(**duration)


def settings_with_window(start: str, cutoff: str) -> Settings:
    """Return the default settings with a custom window of accepted months."""
    return Settings(window=MonthWindow(month(start), month(cutoff)))


@contextmanager
def options(
    values: Mapping[str, str], spark: SparkSession | None = None
) -> Iterator[None]:
    """Temporarily set Spark config options on a session, by default the active one."""
    conf = (spark or SparkSession.active()).conf
    original_values = {name: conf.get(name, None) for name in values}
    for name, value in values.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def make_df(schema: str, rows: Iterable[Mapping | Sequence]) -> DataFrame:
    """Build a DataFrame from dicts or tuples, given a DDL schema or an input table name."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def tables(**table_rows: Iterable[Mapping]) -> Tables:
    """Build the input tables; reference prices and company groups default to empty."""
    table_rows = {"reference_prices": [], "company_groups": [], **table_rows}
    return Tables(
        SparkSession.active(),
        **{name: make_df(name, table_rows[name]) for name in table_rows},
    )


def write_tables(folder: Path, **table_rows: Iterable[Mapping]) -> str:
    """Write input tables as Parquet files and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in table_rows:
        pq.write_table(
            _to_arrow_table(name, table_rows[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns in ascending order, as tuples or as scalars for a single column."""
    selected_df = df.select(*(columns or df.columns))
    rows = [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def count_scanned_rows(df: DataFrame, folder: str) -> int:
    """Execute a DataFrame and count the rows its Parquet scans of a folder output before filtering."""
    with options({"spark.sql.adaptive.enabled": "false"}, df.sparkSession):
        executed_df = df.select("*")
        executed_df.collect()
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
        if folder in scan.relation().location().rootPaths().toString()
    )


def make_declaration(
    well: int | None = 1, period: str = "2026-08", **overrides
) -> dict:
    """Build an in-scope declaration for load 1, with an auto-incrementing row ID."""
    first_day = month(period)
    return {
        "row_id": next(_id_counter),
        "load_id": 1,
        "idpozo": well,
        "anio": first_day.year,
        "mes": first_day.month,
        "periodo": first_day,
        "prod_pet": 10.0,
        "prod_gas": 1000.0,
        "prod_agua": 0.0,
        "tef": 28.0,
        "rectificado": "f",
        "idempresa": "C1",
        "empresa": "Company One",
        "idareapermisoconcesion": "A1",
        "areapermisoconcesion": "Area One",
        "formacion": DEFAULTS.scope.formation,
        "tipo_de_recurso": DEFAULTS.scope.resource_type,
        "_sdc_extracted_at": ago(hours=3),
        "_sdc_batched_at": ago(hours=2),
        "_sdc_received_at": ago(hours=2),
        "_source_sha256": SOURCE_HASH,
        **overrides,
    }


def manifest(month_rows: Mapping[str, int], **overrides) -> dict:
    """Build a manifest matching :func:`make_declaration` rows with the given monthly row counts."""
    return {
        "load_id": 1,
        "feed_id": 1,
        "anio": 2026,
        "resource_id": "annual-file",
        "source_sha256": SOURCE_HASH,
        "hash_scope": "official_csv_bytes",
        "coverage_status": "reviewed_complete_snapshot",
        "extracted_at": ago(hours=3),
        "loaded_at": ago(hours=2),
        "generated_at": ago(hours=1),
        "approved_period": month("2026-08"),
        "accepted_periods": [month(period) for period in month_rows],
        "year_rows": sum(month_rows.values()),
        "month_rows": [
            {"periodo": month(p), "row_count": n} for p, n in month_rows.items()
        ],
        **overrides,
    }


def make_quote(product: str, period: str, price: float | None, **overrides) -> dict:
    """Build a loaded benchmark price quote."""
    fluid = _FLUIDS[product]
    return {
        "product": product,
        "periodo": month(period),
        "benchmark": fluid.benchmark,
        "price": price,
        "currency": "USD",
        "price_unit": fluid.price_unit,
        "source_url": DEFAULTS.price_source_url + product,
        "source_sha256": SOURCE_HASH,
        "snapshot_id": SOURCE_HASH,
        "source_updated_at": date(2026, 10, 7),
        "retrieved_at": ago(days=1),
        "accepted_cutoff": month("2026-08"),
        "energy_basis": fluid.energy_basis,
        **overrides,
    }


def make_group_rule(
    company: str, valid_from: str | None, valid_to: str | None, **overrides
) -> dict:
    """Build a rule that maps a company to operator group G."""
    return {
        "legal_operator_id": company,
        "operator_group_id": "G",
        "operator_group_name": "The Group",
        "valid_from": valid_from,
        "valid_to": valid_to,
        "rule_version": "v1",
        **overrides,
    }


def record(
    well: object = 1,
    mes: object = 8,
    header: Iterable[str] = SOURCE_FIELDS,
    **overrides,
) -> str:
    """Build the text of an in-scope CSV record for 2026."""
    row = {
        "idpozo": well,
        "anio": 2026,
        "mes": mes,
        "prod_pet": "10",
        "prod_gas": "1000",
        "idempresa": "C1",
        "idareapermisoconcesion": "A1",
        "formacion": DEFAULTS.scope.formation,
        "tipo_de_recurso": DEFAULTS.scope.resource_type,
        **overrides,
    }
    buffer = io.StringIO()
    csv.writer(buffer).writerow([row.get(name, "") for name in header])
    return buffer.getvalue().removesuffix("\r\n")


def make_download(
    file_id: int,
    records: Sequence[str],
    header: str | None = ",".join(SOURCE_FIELDS),
    **overrides,
) -> dict:
    """Build a recent download of feed 1 for 2026, with its lines under the ``lines`` key."""
    lines = ([] if header is None else [(0, header)]) + list(
        enumerate(records, start=1)
    )
    content = "".join(f"{text}\n" for _, text in lines).encode()
    return {
        "file_id": file_id,
        "feed_id": 1,
        "anio": 2026,
        "source_url": "https://feeds.example/annual.csv",
        "downloaded_at": ago(hours=1),
        "claimed_sha256": hashlib.sha256(content).hexdigest(),
        "lines": [
            {"file_id": file_id, "line_no": n, "record_text": text} for n, text in lines
        ],
        **overrides,
    }


def make_download_tables(*downloads: dict) -> dict[str, list[dict]]:
    """Convert :func:`make_download` results to ``source_files`` and ``source_lines`` rows."""
    lines = [line for download in downloads for line in download["lines"]]
    return {"source_files": list(downloads), "source_lines": lines[::-1]}


def page(
    page_id: int,
    product: str,
    cells: Sequence[str],
    released: str = "9/2/2026",
    **overrides,
) -> dict:
    """Build a saved price page with a single table row of 2026 prices, starting in January."""
    month_cells = "".join(
        f"<td>{cell}</td>" for cell in [*cells, *[""] * (12 - len(cells))]
    )
    return {
        "page_id": page_id,
        "product": product,
        "source_url": DEFAULTS.price_source_url + product,
        "retrieved_at": ago(hours=1),
        "html": f"<title>{_FLUIDS[product].page_title}</title>"
        f"<table><tr><td>2026</td>{month_cells}</tr></table>Release Date: {released}",
        **overrides,
    }


def make_observation(
    observed_at: datetime, content: str = "a", period: str = "2026-09", **overrides
) -> dict:
    """Build an observation of one month of feed 1, with no arrival delay and an auto-incrementing ID."""
    return {
        "observation_id": next(_id_counter),
        "feed_id": 1,
        "periodo": month(period),
        "observed_at": observed_at,
        "received_at": observed_at,
        **dict.fromkeys(["row_count", "scope_rows", "oil_wells", "gas_wells"], 100),
        "duplicate_rows": 0,
        "oil_m3": 1000,
        "gas_km3": 1000,
        "fingerprint": content,
        "scope_fingerprint": content,
        **overrides,
    }


def make_ring(*vertices: tuple[float, float]) -> list[list[float]]:
    """Build a closed ring from vertices given as offsets from 70 W, 40 S in hundredths of a degree."""
    return [[-70 + x / 100, -40 + y / 100] for x, y in (*vertices, vertices[0])]


def make_box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    """Build a rectangular ring with :func:`make_ring`."""
    return make_ring((west, south), (east, south), (east, north), (west, north))


def feature(code: str | None, label: str | None, *parts: list) -> dict:
    """Build a GeoJSON Polygon feature from one part, or a MultiPolygon from several."""
    geometry_type, coordinates = (
        ("Polygon", parts[0]) if len(parts) == 1 else ("MultiPolygon", parts)
    )
    return {
        "type": "Feature",
        "properties": {"SIGLA": code, "NOMBRE": label},
        "geometry": {"type": geometry_type, "coordinates": coordinates},
    }


def make_layer(layer_id: int, *features: object, **overrides) -> dict:
    """Build a map layer holding the features as a GeoJSON FeatureCollection."""
    geojson = json.dumps({"type": "FeatureCollection", "features": features})
    return {
        "layer_id": layer_id,
        "retrieved_on": NOW.date(),
        "geojson": geojson,
        **overrides,
    }


def _to_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)
