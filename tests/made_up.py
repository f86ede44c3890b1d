"""Small synthetic landed tables covering the data quality issues that the jobs must handle.

All places and values are fictional, and the malformed responses and files are intentional.
"""

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelmill.settings import MAPS, SUPPLY_PHRASES, Scope
from panelmill.sources.tables import SCHEMAS

EARLY = datetime(2020, 1, 10, tzinfo=UTC)
LATE = datetime(2020, 2, 20, 23, 30, tzinfo=UTC)

EDGE_CASE_NAMES = [
    "",
    " padded ",
    "NA",
    "null",
    'Isle "B", Rep.',
    "two\nlines",
    "a\r\nb",
    "cr\r",
    "#hash",
    "back\\slash",
]
EDGE_CASE_NAMES += ["country_name", "Zoë", "Zoë", "zoë", "￥en", "\U0001d538land"]
COUNTRY_NAMES = EDGE_CASE_NAMES + [f"Land {number}" for number in range(84)]
COUNTRY_CODES = ["NA", *(f"C{number}" for number in range(1, len(COUNTRY_NAMES)))]

SURVEY_INDICATORS = {
    "s.rural": "Account, rural (% age 15+)",
    "s.account": MAPS["account"].name,
    "s.twin": "Account, twin (% age 15+)",
    "s.institution": "Financial institution account (% age 15+)",
    "s.case": "Financial Institution Account (% age 15+)",
    "s.none": 'No account because of "other", `odd` worries. (% age 15+)',
    "s.none.again": 'No account because of "other", `odd` worries. (% age 15+)',
    "s.hours": "Used the internet, hours",
    "s.label": "GDP per Capita",
    "s.key": "country_name",
    "s.blank": "",
    "s.shared": "Geographical Outreach, Automated Teller Machines",
    "s.void": "Used the internet, herders (% age 15+)",
}
SUPPLY_CODES = {
    "ATM_CNT": "Geographical Outreach, Automated Teller Machines",
    "atm_CNT": "Geographical Outreach, AUTOMATED TELLER MACHINES",
    "BRANCH_CNT": MAPS["branches"].name,
    "LOAN_AMT": SUPPLY_PHRASES[2],
    "DEPOSIT_AMT": SUPPLY_PHRASES[3],
    "SAVING_AMT": SUPPLY_PHRASES[3],
    "OTHER_CNT": "Use of Financial Services, Savers",
    "BARE_CNT": None,
}
BROKEN_BODIES = [
    None,
    "",
    "<html>503</html>",
    "null",
    "{}",
    "[]",
    '[{"message": "busy"}]',
    '[{"page": 1}, null]',
]


def land_rows(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append rows to a landed table as a new Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def make_page(
    records: list | None, page_number: object = 1, n_pages: object = 1
) -> str:
    return json.dumps([{"page": page_number, "pages": n_pages}, records])


def unwrap_singleton(items: list) -> list | dict:
    return items[0] if len(items) == 1 else items


def make_codelist(list_id: str | None, codes: dict[str | None, str | None]) -> str:
    records = [
        {"@value": code} | ({} if text is None else {"Description": {"#text": text}})
        for code, text in codes.items()
    ]
    return json.dumps(
        {
            "Structure": {
                "CodeLists": {
                    "CodeList": {"@id": list_id, "Code": unwrap_singleton(records)}
                }
            }
        }
    )


def make_series(
    area: str | None, code: str | None, values: dict[str, object], freq: str = "A"
) -> dict:
    observations = [
        {
            "@TIME_PERIOD": period,
            "@OBS_VALUE": None if value is None else str(value),
        }
        for period, value in values.items()
    ]
    return {
        "@FREQ": freq,
        "@REF_AREA": area,
        "@INDICATOR": code,
        "Obs": unwrap_singleton(observations),
    }


def make_dataset(*all_series: dict | None) -> str:
    return json.dumps(
        {"CompactData": {"DataSet": {"Series": unwrap_singleton(list(all_series))}}}
    )


def make_record(
    record_id: int,
    indicator: str | None,
    name: str | None,
    date: str | None,
    value,
    at=EARLY,
) -> tuple:
    return record_id, at, indicator, {"id": "C1", "value": name}, date, value


def _make_responses(bodies: list[str]) -> list[tuple]:
    malformed = [bodies[0][:-3], bodies[0] + "]", bodies[0] + bodies[0]]
    return [
        (
            response_id,
            LATE if response_id % 7 == 6 else EARLY,
            f"listing {response_id % 3}",
            body,
        )
        for response_id, body in enumerate([*bodies, *malformed, *BROKEN_BODIES])
    ]


def _make_country_pages(rng: random.Random) -> list[str]:
    income_groups = [
        "Lowest income band",
        "Lower income band",
        "Top income band",
        "",
        None,
    ]
    countries = [
        {
            "id": f"X{code}",
            "iso2Code": code,
            "name": name,
            "capitalCity": " ",
            "incomeLevel": {"value": rng.choice(income_groups)},
        }
        for name, code in zip(COUNTRY_NAMES, COUNTRY_CODES, strict=True)
    ]
    countries[30] |= {"id": "XC31", "iso2Code": "C31"}
    countries[32]["iso2Code"] = None
    countries[33]["incomeLevel"] = {"value": "Band of one"}
    updates = [
        countries[20] | {"incomeLevel": None},
        countries[21] | {"capitalCity": ""},
        {"name": "World"},
        None,
        7,
    ]
    pages = [
        make_page(countries[start : start + 10], start // 10 + 1, 12)
        for start in range(0, len(countries), 10)
    ]
    return [*pages, make_page(updates, 11, 12), pages[0]]


def _make_observations(rng: random.Random, wealth: dict[str, float]) -> list[tuple]:
    cells = []
    for name in [*COUNTRY_NAMES, "World", "land 1"]:
        wealth_score = wealth.get(name, 0)
        for year in ("2011", "2014", "2017"):
            cells.append(
                (
                    Scope.gdp_indicator_id,
                    name,
                    year,
                    math.exp(9 + wealth_score + rng.gauss(0, 0.3)),
                )
            )
            for indicator in [*SURVEY_INDICATORS, "unlisted"]:
                value = (
                    {"s.account": 70, "s.hours": 20}.get(indicator, 40)
                    + 5 * wealth_score
                    + rng.gauss(0, 4)
                )
                if indicator not in ("s.twin", "s.void") and rng.random() < 0.85:
                    cells.append((indicator, name, year, value))
                    cells += [("s.twin", name, year, value)] * (
                        indicator == "s.account"
                    )
            cells += [("s.void", name, year, None), ("constant", name, year, 0.1)]
    revised_values = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 55.5]
    revised_cells = [
        cell
        for cell in rng.sample(cells, 300)
        if cell[0] not in ("s.account", "s.twin", "s.void")
    ]
    cells += [(*cell[:3], rng.choice(revised_values)) for cell in revised_cells]
    cells += [
        ("s.account", "Land 1", date, 1.0)
        for date in ("2017Q1", "2017.0", "2017\n", " 2017", "٢٠١٧", "", None)
    ]
    cells += [
        (None, "Land 1", "2017", 1.0),
        ("s.account", None, "2017", 1.0),
        ("", "Land 1", "0001", 5e-324),
    ]
    rows = [
        make_record(
            record_id,
            *cell,
            at=LATE + timedelta(hours=record_id % 3) if rng.random() < 0.1 else EARLY,
        )
        for record_id, cell in enumerate(cells)
    ]
    rows += [*rng.sample(rows, 200), (len(rows), EARLY, "s.account", None, "2017", 1.0)]
    rng.shuffle(rows)
    return rows


def _make_datasets(rng: random.Random, wealth: dict[str, float]) -> list[str]:
    def sample_value(name: str) -> object:
        if rng.random() < 0.06:
            return rng.choice(
                [
                    "n/a",
                    "NaN",
                    "1,204.5",
                    "1.2E+03",
                    "0",
                    "1",
                    " 5",
                    "1e999",
                    "+.5",
                    "5.",
                    None,
                ]
            )
        return math.exp(6 + wealth[name] + rng.gauss(0, 0.5))

    bodies = []
    for name, area in zip(COUNTRY_NAMES, COUNTRY_CODES, strict=True):
        years = rng.choice(
            [["2017"], ["2014", "2016", "2017", "2018", "2017-Q1"], ["2014", "2017"]]
        )
        bodies.append(
            make_dataset(
                *[
                    make_series(
                        area, code, {year: sample_value(name) for year in years}
                    )
                    for code in SUPPLY_CODES
                ]
            )
        )
    edge_cases = [
        make_series(None, "ATM_CNT", {"2017": 1}),
        make_series("C5", None, {"2017": 1}),
        {"@FREQ": "A"},
        None,
    ]
    edge_cases += [
        make_series("C5", "ATM_CNT", {"2017": 1}, freq="Q"),
        *[make_series(area, "NEW_CNT", {"2015": 3}) for area in COUNTRY_CODES[:9]],
    ]
    return [
        *bodies,
        bodies[3],
        make_dataset(make_series("C4", "LOAN_AMT", {"2017": 12.5})),
        make_dataset(*edge_cases),
    ]


def _make_archive_rows(rng: random.Random, wealth: dict[str, float]) -> list[tuple]:
    def maybe_corrupt(value: float) -> float | None:
        return (
            rng.choice([None, math.nan, math.inf, 0.0, -1.0, 100.0])
            if rng.random() < 0.05
            else value
        )

    rows = []
    for name in COUNTRY_NAMES:
        for year in (2008, 2009, 2010, rng.choice([2010, None])):
            shares = [
                maybe_corrupt(50 + 10 * wealth[name] + rng.gauss(0, 8))
                for _ in range(5)
            ]
            levels = [
                maybe_corrupt(math.exp(5 + wealth[name] + rng.gauss(0, 0.5)))
                for _ in range(5)
            ]
            group = rng.choices(["Low", "High", "Rare", None], [10, 10, 1, 1])[0]
            cheques = None if year == 2010 else 3.0
            rows.append(
                (
                    3 * len(rows),
                    None if rng.random() < 0.05 else name,
                    year,
                    group,
                    *shares,
                    None,
                    cheques,
                    *levels,
                )
            )
    return [
        *rows,
        (-1, "Land 1", 2010, "Low", *[None] * 12),
        (-2, None, 2010, None, *[None] * 6, 1.0, *[None] * 5),
    ]


CSV_FILES = [
    (
        1,
        "survey_1.csv",
        'country,date,"Share, ""a"" (%)",b\nNA,2004,1.5,n/a\n\n"Isle ""B"", Rep.",2006.0,,-3\n,2005,"",+.5\n',
    ),
    (
        2,
        "supply_2.csv",
        ',Country,Year,atms\r\n0,NA,2004,7\r\n1,C1,2004\r\n2,C1,2005,1,2\r\n3,C2,2005,"8\r\n4,NA,2004,9',
    ),
    (3, "survey_3.csv", "country,date,only header\n"),
    (4, "survey_4.csv", None),
    (5, "survey_5.csv", ""),
    (6, "survey_6.csv", "one column\nx\n\n"),
    (7, "survey_7.csv", "country,date,b,b\nNA,2004,1e999,2\nLand 1,2004, 1,1d\n"),
]


def land_all_tables(data_dir: Path) -> Path:
    rng = random.Random(7)
    wealth = {name: rng.gauss(0, 1) for name in COUNTRY_NAMES}
    datasets = [
        ("1", "HOUSEHOLD FINANCE SURVEY"),
        ("2", "Household Finance Survey"),
        ("3", "Household Finance Survey "),
    ]
    indicators = [
        {"id": key, "name": name, "source": {"id": "2"}}
        for key, name in SURVEY_INDICATORS.items()
    ]
    indicators = [
        indicators[3] | {"name": "Working title"},
        *indicators,
        indicators[0] | {"name": None},
    ]
    indicators.append(
        {
            "id": "unlisted",
            "name": "Account of another dataset (%)",
            "source": {"id": "1"},
        }
    )
    dimensions = [
        {"@conceptRef": "FREQ", "@codelist": "CL_FREQ"},
        {"@conceptRef": "REF_AREA"},
    ]
    families = [
        {"@id": "FAS", "Components": {"Dimension": dimensions}},
        {"Components": {"Dimension": dimensions[0]}},
    ]
    responses = {
        "wb_sources": [
            make_page([{"id": key, "name": name}]) for key, name in datasets
        ],
        "wb_indicators": [make_page(indicators[:5]), make_page(indicators[5:])],
        "wb_countries": _make_country_pages(rng),
        "sdmx_structure": [
            json.dumps({"Structure": {"KeyFamilies": {"KeyFamily": family}}})
            for family in families
        ],
        "sdmx_codes": [
            make_codelist(
                Scope.indicator_list, {"BARE_CNT": "Former Automated Teller Machines"}
            ),
            make_codelist(Scope.indicator_list, {None: "No code", **SUPPLY_CODES}),
            make_codelist(
                Scope.area_list, {COUNTRY_CODES[-1]: "Listed in the wrong table"}
            ),
            make_codelist(None, {"X": "No list"}),
        ],
        "sdmx_areas": [
            make_codelist(Scope.area_list, dict.fromkeys(codes, "An area"))
            for codes in (COUNTRY_CODES[40:-1], COUNTRY_CODES[:45])
        ],
        "sdmx_data": _make_datasets(rng, wealth),
    }
    for table_name, bodies in responses.items():
        land_rows(data_dir, table_name, reversed(_make_responses(bodies)))
    observations = _make_observations(rng, wealth)
    for part in range(3):
        land_rows(data_dir, "wb_observations", observations[part::3])
    shape_codes = [f"X{code}" for code in COUNTRY_CODES[5:]] + [
        "XC31",
        "-99",
        "-99",
        None,
    ]
    continents = ["Asia", "Asia", "Europe", "Antarctica", "antarctica", None]
    land_rows(
        data_dir,
        "country_shapes",
        [
            (n, code, "Land 1", rng.choice(continents), rng.randbytes(9))
            for n, code in enumerate(shape_codes)
        ],
    )
    land_rows(data_dir, "panel_archive", _make_archive_rows(rng, wealth))
    land_rows(data_dir, "csv_exports", CSV_FILES)
    return data_dir
