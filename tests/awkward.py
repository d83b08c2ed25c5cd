"""Generators for small, random, synthetic tables with a high rate of edge cases.

Values are sampled from short lists so that ties, duplicates, nulls and boundary timestamps occur
together far more often than in real data.
"""

import math
from datetime import date, timedelta
from random import Random

from tests import support
from tests.support import ago, month
from wellbook.settings import shift_month
from wellbook.sources.schemas import SOURCE_FIELDS

_PERIODS = [
    f"{shift_month(date(2022, 12, 1), n):%Y-%m}" for n in range(46) if n not in (1, 17)
]
_COMPANIES = ["C1", "C1", "C2", "C3", "EQ1", "G", "", None, "__missing__", "rest"]
_AREAS = ["A1", "A1", "A2", "A3", "A4", "A5", 'a,"6"', " A7", "Ñ8", "", None]
_NAMES = [
    "Ágil  S.A. ",
    "AGIL",
    "Cañadón Nº 2",
    "zeta",
    'Two\r\nlines, "quoted" \\',
    "",
    None,
]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, -1e-13, -1e-12, -3.5]
_EDGE_CASE_TIMESTAMPS = [
    None,
    ago(days=5),
    ago(days=7),
    ago(days=7, microseconds=1),
    ago(),
    ago(seconds=-1),
]
_EDGE_CASE_CSV_VALUES = {
    "prod_pet": ["", "-1", "nan", "1e400", " 1", "1.5d", "+.5", "5.", "1,5"],
    "idpozo": ["7.0", "1.5", "0", "", "2e1", "9007199254740993", "9223372036854775808"],
    "mes": ["13", "08", "8.00"],
    "anio": ["1999", ""],
    "fechaingreso": [
        "2026-02-30",
        "2026",
        "2026-01-05 24:00:00",
        "2026-01-05T01:02:03.25+05:30",
    ],
    "observaciones": ["NULL", " padded ", 'a,"b"\nc\\', "\r\n"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    current = _add_duplicates(random, _generate_declarations(random))
    return {
        "declarations": current,
        "prior_declarations": _add_duplicates(
            random, _generate_restatements(random, current)
        ),
        "load_manifests": _generate_manifests(random, current),
        "reviewed_corrections": _add_duplicates(
            random, [_generate_correction(random, n) for n in range(80)]
        ),
        "reference_prices": _add_duplicates(random, _generate_quotes(random)),
        "company_groups": [
            support.make_group_rule("C1", "2024-03-15", None),
            support.make_group_rule(
                "C2", "2023-01-01", "2025-06-30", operator_group_name=None
            ),
            support.make_group_rule("C3", "2023-1-1", "", rule_version="v3"),
            support.make_group_rule("EQ1", "2023-01-01", "never"),
            support.make_group_rule(
                "", "2026-01-01", "", operator_group_id="H", rule_version=None
            ),
        ],
        **support.make_download_tables(
            *[_generate_download(random, download_id) for download_id in range(48)]
        ),
        "price_pages": _add_duplicates(
            random, [_generate_price_page(random, page_id) for page_id in range(40)]
        ),
        "source_observations": _add_duplicates(random, _generate_observations(random)),
        "map_layers": _generate_layers(random),
    }


def _maybe_edge_case(
    random: Random, default: object, edge_cases: list, probability: float = 0.1
) -> object:
    return random.choice(edge_cases) if random.random() < probability else default


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.sample(rows, len(rows) // 15)
    random.shuffle(rows)
    return rows


def _random_amount(random: Random, edge_case_probability: float = 0.02) -> float | None:
    amount = _maybe_edge_case(random, round(random.uniform(1, 900), 2), [0.0], 0.2)
    return _maybe_edge_case(random, amount, _EDGE_CASE_NUMBERS, edge_case_probability)


def _generate_declarations(random: Random) -> list[dict]:
    rows = [
        support.make_declaration(well, load_id=10 + well % 3)
        for well in range(100, 109)
    ]
    rows[0]["empresa"] = "Second spelling"
    for well in [*range(1, 14), 0, -1, None]:
        company = random.choice(_COMPANIES)
        area = random.choice(_AREAS)
        for period in random.choices(_PERIODS[random.randrange(30) :], k=45):
            row = support.make_declaration(
                well,
                period,
                load_id=random.randrange(1, 6),
                prod_pet=_random_amount(random),
                prod_gas=_random_amount(random),
                tef=_maybe_edge_case(
                    random, 30.0, [0.0, 12.5, 31.5, 32.0, None, math.nan], 0.3
                ),
                rectificado=_maybe_edge_case(random, "f", ["t", "T", "", None], 0.3),
                idempresa=_maybe_edge_case(random, company, _COMPANIES),
                empresa=random.choice(_NAMES),
                idareapermisoconcesion=_maybe_edge_case(random, area, _AREAS),
                areapermisoconcesion=_maybe_edge_case(
                    random, "Cañadón Nº 2", _NAMES, 0.2
                ),
            )
            invalid_periods = [
                None,
                row["periodo"].replace(day=15),
                shift_month(row["periodo"], 1),
            ]
            edge_cases_by_column = {
                "periodo": invalid_periods * 3,
                "anio": [None, 10**12],
                "mes": [None, 0, 13],
            }
            edge_cases_by_column |= {
                "formacion": [None, "Piedra Umbria"],
                "_source_sha256": [None, "0"],
            }
            for column, edge_cases in edge_cases_by_column.items():
                row[column] = _maybe_edge_case(
                    random, row[column], edge_cases, 0.02 * len(edge_cases)
                )
            for column in ("_sdc_batched_at", "_sdc_extracted_at"):
                row[column] = _maybe_edge_case(
                    random, row[column], _EDGE_CASE_TIMESTAMPS, 0.3
                )
            rows.append(row)
    return rows


def _generate_restatements(random: Random, current: list[dict]) -> list[dict]:
    sampled_by_id = {
        row["row_id"]: row
        for row in current
        if row["mes"] != 8 and random.random() < 0.9
    }
    return [
        {
            **row,
            "prod_gas": _maybe_edge_case(
                random, row["prod_gas"], [_random_amount(random)]
            ),
            "idempresa": _maybe_edge_case(random, row["idempresa"], ["C1", "C9"], 0.03),
            "idareapermisoconcesion": _maybe_edge_case(
                random, row["idareapermisoconcesion"], ["A1", "A9"]
            ),
        }
        for row in sampled_by_id.values()
    ]


def _generate_manifests(random: Random, declarations: list[dict]) -> list[dict]:
    valid_manifests = [
        support.manifest({"2026-08": 3}, load_id=n, feed_id=n) for n in (10, 11, 12)
    ]
    edge_case_manifests = [
        support.manifest(
            {period: random.randrange(4) for period in random.sample(_PERIODS, 6)},
            load_id=load_id,
            feed_id=load_id // 2,
            year_rows=sum(row["load_id"] == load_id for row in declarations),
            extracted_at=random.choice(
                [ago(hours=3), ago(days=40), ago(days=70), ago(days=71)]
            ),
            generated_at=random.choice([ago(), ago(hours=3), ago(hours=-23)]),
            accepted_periods=random.choices(
                [
                    None,
                    month("2026-06"),
                    month("2026-07"),
                    date(2026, 7, 9),
                    month("2026-08"),
                ],
                k=random.randrange(3),
            ),
        )
        for load_id in range(2, 10)
    ]
    edge_case_manifests[0]["month_rows"] += [
        None,
        {"periodo": None},
        {"periodo": date(2026, 8, 9), "row_count": 1},
    ]
    return valid_manifests + edge_case_manifests


def _generate_correction(random: Random, correction_id: int) -> dict:
    return {
        "correction_id": correction_id,
        "well_id": random.choice([*range(1, 12), None]),
        "company_id": random.choice([*_COMPANIES, "unknown"]),
        "area_id": random.choice([*_AREAS, "unknown"]),
        "periodo": _maybe_edge_case(
            random, month(random.choice(_PERIODS[-9:])), [None, date(2026, 3, 2)]
        ),
        "gas_delta_million_m3": _random_amount(random, 0.2),
    }


def _generate_quotes(random: Random) -> list[dict]:
    rows = []
    for product in ("oil", "gas"):
        for period in ["2022-03", *_PERIODS]:
            row = support.make_quote(
                product,
                period,
                _maybe_edge_case(random, 40 + len(rows) / 4, _EDGE_CASE_NUMBERS),
            )
            if random.random() < 0.2:
                row[random.choice(list(row))] = None
            rows.append(row)
    return [
        *rows,
        support.make_quote(
            "gas", "2021-01", 2.0, periodo=date(2025, 5, 2), price_unit="MMBtu"
        ),
    ]


def _generate_download(random: Random, download_id: int) -> dict:
    year = random.choice([2024, 2026, 2026])
    header = random.sample(list(SOURCE_FIELDS), len(SOURCE_FIELDS))
    header = _maybe_edge_case(
        random, header, [[*header, "id"], header[1:], [*header, "mes"]], 0.15
    )
    records = []
    for mes in [mes for mes in range(5, 10) if random.random() < 0.93]:
        for well in [1, 2, 3, *_maybe_edge_case(random, [], [[3]], 0.02)]:
            cells = {"idpozo": well, "mes": mes, "anio": year, "idusuario": download_id}
            cells["prod_pet"] = _maybe_edge_case(
                random, random.choice(["10", "10.00", "1e1"]), ["11"], 0.03
            )
            if well == 3:
                cells |= {
                    "formacion": "",
                    "prod_gas": _maybe_edge_case(random, "0", ["-0", "-1e-13", "-2"]),
                }
            if random.random() < 0.025:
                field = random.choice(list(_EDGE_CASE_CSV_VALUES))
                cells[field] = random.choice(_EDGE_CASE_CSV_VALUES[field])
            text = support.record(header=header, **cells)
            records.append(
                _maybe_edge_case(random, text, [f"{text},", f'"{text}', ""], 0.005)
            )
    return support.make_download(
        download_id,
        _maybe_edge_case(random, records, [[]], 0.05),
        _maybe_edge_case(
            random, random.choice(["", "\ufeff"]) + ",".join(header), [None], 0.05
        ),
        feed_id=download_id % 5,
        anio=year,
        downloaded_at=_maybe_edge_case(
            random, ago(days=random.randrange(5)), _EDGE_CASE_TIMESTAMPS[1:], 0.2
        ),
        modified_after=_maybe_edge_case(random, None, [ago(days=9)], 0.05),
    )


def _generate_price_page(random: Random, page_id: int) -> dict:
    edge_case_cells = [
        "61.00",
        "NA",
        "--",
        "<b>&nbsp;62.50 </b>",
        "W",
        "NA",
        "0.00",
        "6.1",
    ]
    row = support.page(
        page_id,
        random.choice(["oil", "gas"]),
        [
            _maybe_edge_case(random, "60.00", edge_case_cells)
            for _ in range(random.choice([8, 9, 9, 9]))
        ],
        _maybe_edge_case(random, "9/2/2026", ["2/30/2026", "10/15/2026", "soon"]),
        retrieved_at=ago(days=random.randrange(-1, 14)),
    )
    return {
        **row,
        "html": _maybe_edge_case(random, row["html"], [None, "", row["html"] * 2]),
    }


def _generate_observations(random: Random) -> list[dict]:
    periods = [
        "2026-05",
        "2026-06",
        "2026-07",
        "2026-08",
        *["2026-09"] * 5,
        "2026-10",
        "2026-11",
    ]
    rows = []
    for step in range(400):
        received_at = ago(hours=12 * ((399 - step) // 12))
        delay = timedelta(hours=_maybe_edge_case(random, 0, [-1, 12, 36, 48], 0.25))
        rows.append(
            support.make_observation(
                received_at - delay,
                _maybe_edge_case(random, "a", ["b", "c"]),
                random.choice(periods),
                feed_id=random.choice([1, 1, 1, 2, 3, *range(4, 4 + step // 390)]),
                received_at=received_at,
                row_count=_maybe_edge_case(random, 100, [0, 97, 98]),
                oil_m3=_maybe_edge_case(random, 1000, [0, 499, 500, 2000, 2001]),
                duplicate_rows=_maybe_edge_case(random, 0, [1]),
                scope_fingerprint=_maybe_edge_case(random, "a", ["b"]),
            )
        )
    return rows


def _generate_layers(random: Random) -> list[dict]:
    def generate_polygon() -> list:
        x = random.randrange(30)
        y = random.randrange(30)
        size = random.choice([4, 4, 8, 40])
        max_x, max_y = x + size, y + size
        notch = [(max_x - 1, max_y), (max_x - 1, y + 1), (x + 1, y + 1), (x + 1, max_y)]
        hole = support.make_box(x + 1, y + 1, max_x - 1, max_y - 1)
        shapes = [
            [support.make_box(x, y, max_x, max_y)],
            [support.make_box(x, y, max_x, max_y)[::-1], hole],
            [support.make_ring((x, y), (max_x, y), (max_x, max_y), *notch, (x, max_y))],
            [support.make_ring((x, y), (max_x, y + 1), (x + 2, max_y))],
        ]
        degenerate_ring = support.make_ring((x, y), (x + 1, y + 1), (x + 2, y + 2))
        edge_cases = [
            [degenerate_ring],
            [support.make_box(x, y, 900, max_y)],
            [support.make_box(x, y, max_x, max_y)[:-1]],
        ]
        return _maybe_edge_case(random, random.choice(shapes), [*edge_cases, []], 0.15)

    def generate_feature() -> object:
        code = _maybe_edge_case(random, random.choice(_AREAS), [" A2\t", "unknown"])
        label = _maybe_edge_case(random, "CANADON  NO. 2", _NAMES, 0.3)
        feature = support.feature(
            code,
            label,
            *[generate_polygon() for _ in range(random.choice([1, 1, 2, 3]))],
        )
        point = {**feature, "geometry": {"type": "Point", "coordinates": [-70, -40]}}
        return _maybe_edge_case(
            random, feature, [point, {**feature, "geometry": None}, {}, None]
        )

    layers = [
        support.make_layer(n, *[generate_feature() for _ in range(n)]) for n in range(9)
    ]
    malformed_geojson = [
        None,
        "",
        "[]",
        '{"type": "Feature"}',
        layers[3]["geojson"][:-2],
    ]
    malformed_geojson.append(layers[2]["geojson"] + " trailing text")
    return layers + [
        support.make_layer(20 + n, geojson=text)
        for n, text in enumerate(malformed_geojson)
    ]
