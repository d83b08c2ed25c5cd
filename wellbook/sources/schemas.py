"""Schemas for every input table, and predicates on raw source fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col

from wellbook.functions.rules import holds
from wellbook.settings import Scope

# The 38 fields of an annual declarations file, in published order, with their types.
SOURCE_FIELDS = {
    "idempresa": "string",
    "anio": "bigint",
    "mes": "bigint",
    "idpozo": "bigint",
    "prod_pet": "double",
    "prod_gas": "double",
    "prod_agua": "double",
    "iny_agua": "double",
    "iny_gas": "double",
    "iny_co2": "double",
    "iny_otro": "double",
    "tef": "double",
    "vida_util": "double",
    "tipoextraccion": "string",
    "tipoestado": "string",
    "tipopozo": "string",
    "observaciones": "string",
    "fechaingreso": "timestamp",
    "rectificado": "string",
    "habilitado": "string",
    "idusuario": "bigint",
    "empresa": "string",
    "sigla": "string",
    "formprod": "string",
    "profundidad": "double",
    "formacion": "string",
    "idareapermisoconcesion": "string",
    "areapermisoconcesion": "string",
    "idareayacimiento": "string",
    "areayacimiento": "string",
    "cuenca": "string",
    "provincia": "string",
    "tipo_de_recurso": "string",
    "proyecto": "string",
    "clasificacion": "string",
    "subclasificacion": "string",
    "sub_tipo_recurso": "string",
    "fecha_data": "timestamp",
}

# The publisher's row number, and the only year whose files may include it.
OPTIONAL_FIELD = "id"
OPTIONAL_FIELD_YEAR = 2024
RECORD_FIELDS = {**SOURCE_FIELDS, OPTIONAL_FIELD: "bigint"}

# The natural key of a well-month in the source.
SOURCE_KEY = ["idpozo", "anio", "mes"]

# Lineage columns added to each record during ingestion.
LINEAGE_FIELDS = {
    "periodo": "date",
    "_sdc_extracted_at": "timestamp",
    "_sdc_batched_at": "timestamp",
    "_sdc_received_at": "timestamp",
    "_source_sha256": "string",
}

_DECLARATION_FIELDS = {
    "row_id": "bigint",
    "load_id": "bigint",
    **RECORD_FIELDS,
    **LINEAGE_FIELDS,
}
_RETAINED_FIELDS = """
    row_id idempresa anio mes idpozo prod_pet prod_gas prod_agua tef rectificado empresa formacion
    idareapermisoconcesion areapermisoconcesion tipo_de_recurso fecha_data periodo
    _sdc_extracted_at _sdc_batched_at
""".split()


def _to_ddl(fields: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


SCHEMAS = {
    "declarations": _to_ddl(_DECLARATION_FIELDS),
    "prior_declarations": _to_ddl(
        {name: _DECLARATION_FIELDS[name] for name in _RETAINED_FIELDS}
    ),
    "load_manifests": """
        load_id bigint, feed_id bigint, anio bigint, resource_id string, source_sha256 string,
        hash_scope string, coverage_status string, extracted_at timestamp, loaded_at timestamp,
        generated_at timestamp, approved_period date, accepted_periods array<date>,
        year_rows bigint, month_rows array<struct<periodo: date, row_count: bigint>>
    """,
    "reviewed_corrections": """
        correction_id bigint, well_id bigint, company_id string, area_id string, periodo date,
        gas_delta_million_m3 double
    """,
    "source_files": """
        file_id bigint, feed_id bigint, anio bigint, source_url string, downloaded_at timestamp,
        modified_before timestamp, modified_after timestamp, claimed_sha256 string
    """,
    "source_lines": "file_id bigint, line_no bigint, record_text string",
    "source_observations": """
        observation_id bigint, feed_id bigint, periodo date, observed_at timestamp,
        received_at timestamp, row_count bigint, scope_rows bigint, oil_wells bigint,
        gas_wells bigint, duplicate_rows bigint, oil_m3 decimal(18,2), gas_km3 decimal(18,2),
        fingerprint string, scope_fingerprint string
    """,
    "reference_prices": """
        product string, periodo date, benchmark string, price double, currency string,
        price_unit string, source_url string, source_sha256 string, source_updated_at date,
        retrieved_at timestamp, accepted_cutoff date, snapshot_id string, energy_basis string
    """,
    "price_pages": """
        page_id bigint, product string, source_url string, retrieved_at timestamp, html string
    """,
    "company_groups": """
        legal_operator_id string, operator_group_id string, operator_group_name string,
        valid_from string, valid_to string, rule_version string
    """,
    "map_layers": "layer_id bigint, retrieved_on date, geojson string",
}


def in_scope(scope: Scope) -> Column:
    """Check a raw row's formation and resource type against ``scope``, with SQL null semantics."""
    return (col("formacion") == scope.formation) & (
        col("tipo_de_recurso") == scope.resource_type
    )


def is_amendment() -> Column:
    """Check whether a raw row is flagged as amending an earlier one."""
    return holds(col("rectificado").isin("t", "T"))
