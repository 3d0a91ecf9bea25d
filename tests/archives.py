"""Builders for small test extract archives. All people, addresses and figures are synthetic."""

from __future__ import annotations

import base64
import json
import random
import struct
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.catalog import RAW_TABLE_BY_SOURCE, SHARED_LOOKUP_TABLE

RowsByTable = Mapping[str, list[dict]]


def utc_midnight(month: int, day_of_month: int = 1) -> datetime:
    """Return midnight UTC on the given day in 2023."""
    return datetime(2023, month, day_of_month, tzinfo=timezone.utc)


def encode_geography_point(latitude: float, longitude: float, srid: int = 4326) -> str:
    """Encode a geography point in the address source's base64 format."""
    return base64.b64encode(
        struct.pack("<IHdd", srid, 0x0C01, latitude, longitude)
    ).decode()


def make_demographics_xml(**fields: str) -> str:
    """Build a person's demographics XML from the given elements."""
    children = "".join(f"<{name}>{text}</{name}>" for name, text in fields.items())
    return f"<IndividualSurvey>{children}</IndividualSurvey>"


EXTRACT_TIMES = [utc_midnight(2), utc_midnight(4), utc_midnight(6), utc_midnight(8)]
JANUARY_5 = "2023-01-05T00:00:00.000Z"
# Only a few distinct timestamps, one of them in three formats, so that versions often tie.
MODIFIED_TIMES = [
    "2023-01-05T10:00:00.000Z",
    "2023-01-05T05:00:00.000-05:00",
    "2023-01-05 10:00:00.000",
    "2023-03-09T08:30:00.250Z",
    "2023-05-20T23:59:59.999Z",
    "2023-07-02T00:00:01.100+02:00",
]
# Covers times before, between and after the extracts, exactly at two of them, and across a UTC month boundary.
ORDER_TIMES = [
    "2022-12-31T22:00:00.000-05:00",
    "2022-03-15T12:00:00.000Z",
    "2023-03-15T12:00:00.000Z",
    "2023-04-01T00:00:00.000Z",
    "2023-06-01T00:00:00.000Z",
    "2023-07-01T00:30:00.000+02:00",
    "2023-09-10T09:00:00.000Z",
]
AMOUNTS = [0.0, 19.99, 1234.56785, 0.00005, 7.5]
NAMES = ["Garden", "Kitchen", "garden ", "Décor", "", "Unknown"]
LOOKUP_SOURCES = [
    source
    for source, table in RAW_TABLE_BY_SOURCE.items()
    if table == SHARED_LOOKUP_TABLE
]

# Raw table -> (rows per extract, values to sample for each column).
# Foreign key ranges exceed the referenced id ranges, and ids are sampled sparsely enough to arrive late or never.
TABLE_SPECS = {
    "raw_order_header": (
        40,
        {
            "salesorderid": range(60),
            "orderdate": ORDER_TIMES,
            "duedate": ["2023-10-01T00:00:00.000Z"] * 6
            + ["2023-05-01T00:00:00.000Z", "n/a"],
            "shipdate": ["2023-09-20T00:00:00.000Z", ""],
            "onlineorderflag": [True] * 5 + [False],
            "customerid": [1] * 8 + list(range(16)),
            "territoryid": range(6),
            "shiptoaddressid": range(10),
            "currencyrateid": [*range(6), None, None, None],
            **dict.fromkeys(
                ["salesordernumber", "purchaseordernumber", "accountnumber"],
                ["A-1", "B-2"],
            ),
            **dict.fromkeys(
                ["revisionnumber", "status", "salespersonid", "billtoaddressid"],
                range(3),
            ),
            **dict.fromkeys(["shipmethodid", "creditcardid"], range(3)),
            "creditcardapprovalcode": ["none"],
            **dict.fromkeys(
                ["subtotal", "taxamt", "freight", "totaldue"], AMOUNTS * 8 + [-1.0]
            ),
        },
    ),
    "raw_order_detail": (
        110,
        {
            "salesorderid": range(62),
            "salesorderdetailid": range(5),
            "carriertrackingnumber": ['say "hi"', "two\nlines", "é\\"],
            "orderqty": [1, 2, 3, 40] * 5 + [0, 2**32],
            "productid": [1] * 6 + list(range(14)),
            "specialofferid": [1] * 4 + list(range(7)),
            "unitprice": AMOUNTS * 5 + [1e15],
            "unitpricediscount": [0.0, 0.15, 0.3333, 1.0] * 5 + [1.5],
            "linetotal": AMOUNTS,
        },
    ),
    "raw_customer": (
        8,
        {
            "customerid": range(14),
            "personid": range(9),
            **dict.fromkeys(["storeid", "territoryid"], range(2)),
            "accountnumber": ["C-1", "C-2"],
        },
    ),
    "raw_person": (
        6,
        {
            "businessentityid": range(8),
            "namestyle": [False],
            "emailpromotion": range(3),
            **dict.fromkeys(["persontype", "title", "suffix"], ["x"]),
            **dict.fromkeys(
                ["firstname", "middlename", "lastname"], ["Ylva", " Øren ", ""]
            ),
            "demographics": [
                make_demographics_xml(
                    YearlyIncome="low",
                    Education="Secondary",
                    Occupation="Crafts",
                    HomeOwnerFlag="1",
                ),
                make_demographics_xml(
                    YearlyIncome="high",
                    Education="First Degree",
                    Gender="F",
                    HomeOwnerFlag="0",
                ),
                make_demographics_xml(
                    BirthDate="1981-02-05Z",
                    TotalChildren="many",
                    Occupation=" R&amp;D ",
                ),
                make_demographics_xml(Gender="M")[:-9],
            ],
        },
    ),
    "raw_email_address": (
        6,
        {
            "businessentityid": range(9),
            "emailaddressid": range(3),
            "emailaddress": ["a@x.test", " B@X.TEST"],
        },
    ),
    "raw_address": (
        7,
        {
            "addressid": range(9),
            "stateprovinceid": range(5),
            **dict.fromkeys(
                ["addressline1", "addressline2", "city", "postalcode"], ["One", "Two"]
            ),
            "spatiallocation": [
                encode_geography_point(47.5, -122.25),
                encode_geography_point(-90, 180),
            ]
            * 3
            + [encode_geography_point(91, 0), encode_geography_point(1, 1, 0), "junk"],
        },
    ),
    "raw_product": (
        11,
        {
            "productid": range(12),
            "productsubcategoryid": range(5),
            "name": NAMES,
            **dict.fromkeys(
                [
                    "productnumber",
                    "size",
                    "sizeunitmeasurecode",
                    "weightunitmeasurecode",
                ],
                ["x"],
            ),
            **dict.fromkeys(["color", "productline", "class", "style"], ["R", "R "]),
            **dict.fromkeys(["makeflag", "finishedgoodsflag"], [True]),
            **dict.fromkeys(
                [
                    "safetystocklevel",
                    "reorderpoint",
                    "daystomanufacture",
                    "productmodelid",
                ],
                [4],
            ),
            **dict.fromkeys(["standardcost", "listprice", "weight"], AMOUNTS),
            **dict.fromkeys(["sellstartdate", "sellenddate"], ORDER_TIMES[:1]),
        },
    ),
    "raw_offer_product": (3, {"specialofferid": range(3), "productid": range(3)}),
    "raw_special_offer": (
        4,
        {
            "specialofferid": [1, *range(6)],
            "discountpct": [0.0, 0.25],
            **dict.fromkeys(["description", "type", "category"], NAMES),
            **dict.fromkeys(["startdate", "enddate"], ORDER_TIMES[:1]),
            **dict.fromkeys(["minqty", "maxqty"], [1]),
        },
    ),
    "raw_currency_rate": (
        4,
        {
            "currencyrateid": range(5),
            "currencyratedate": ORDER_TIMES,
            **dict.fromkeys(
                ["fromcurrencycode", "tocurrencycode"], ["ABC", "déf"] * 4 + ["AB"]
            ),
            **dict.fromkeys(
                ["averagerate", "endofdayrate"], [1.5, 0.0000005] * 4 + [0.0000004]
            ),
        },
    ),
    "raw_territory": (
        4,
        {
            "territoryid": range(5),
            "name": NAMES,
            "countryregioncode": ["AA", "aa"],
            "groupname": ["Inner Coast", "Far Shore"],
            **dict.fromkeys(
                ["salesytd", "saleslastyear", "costytd", "costlastyear"], AMOUNTS
            ),
        },
    ),
    SHARED_LOOKUP_TABLE: (
        14,
        {
            "source_table": [*LOOKUP_SOURCES, "unknown.source"],
            **dict.fromkeys(
                [
                    "productcategoryid",
                    "productsubcategoryid",
                    "stateprovinceid",
                    "territoryid",
                ],
                range(4),
            ),
            **dict.fromkeys(
                ["stateprovincecode", "countryregioncode"], ["AA", "aa", "BB"]
            ),
            "isonlystateprovinceflag": [False],
            "name": NAMES,
        },
    ),
}
ARROW_TYPES = {int: pa.int64(), float: pa.float64(), bool: pa.bool_(), str: pa.string()}


def _get_column_choices(table: str) -> dict:
    guid_choices = {} if table == "raw_currency_rate" else {"rowguid": ["g1", "g2"]}
    return {
        **TABLE_SPECS[table][1],
        **guid_choices,
        "modifieddate": MODIFIED_TIMES * 4 + ["2023-02-30T00:00:00.000Z"],
    }


def generate_dirty_rows(seed: int) -> RowsByTable:
    """Generate four extracts with ties, nulls, duplicates, late-arriving versions and orphaned foreign keys."""
    rng = random.Random(seed)

    def sample_value(column: str, values: list) -> object:
        return (
            None
            if column != "source_table" and rng.random() < 0.025
            else rng.choice(values)
        )

    rows_by_table = {}
    for table, (rows_per_extract, _) in TABLE_SPECS.items():
        rows = [
            {
                column: sample_value(column, values)
                for column, values in _get_column_choices(table).items()
            }
            | {
                "extracted_at": EXTRACT_TIMES[record_no // rows_per_extract],
                "record_no": record_no,
            }
            for record_no in range(rows_per_extract * len(EXTRACT_TIMES))
        ]
        rows_by_table[table] = rows + rng.choices(rows, k=rows_per_extract // 2)
    return rows_by_table


def make_order_header(order_id: int, month: int, **overrides: object) -> dict:
    """Build a valid online order header dated in the given month of 2023."""
    order_date = utc_midnight(month).isoformat()
    amounts = dict.fromkeys(["subtotal", "taxamt", "freight", "totaldue"], 0.0)
    ids = {
        "salesorderid": order_id,
        "salesordernumber": f"N{order_id}",
        "customerid": 1,
        "territoryid": 1,
    }
    return {
        **ids,
        **amounts,
        "orderdate": order_date,
        "duedate": order_date,
        "onlineorderflag": True,
        **overrides,
    }


def make_order_line(order_id: int, line_id: int, **overrides: object) -> dict:
    """Build a valid order line."""
    prices = {
        "orderqty": 3,
        "unitprice": 0.3333,
        "unitpricediscount": 0.1235,
        "linetotal": 0.87645,
    }
    return (
        {
            "salesorderid": order_id,
            "salesorderdetailid": line_id,
            "productid": 7,
            "specialofferid": 1,
        }
        | prices
        | overrides
    )


def make_product(product_id: int, name: str) -> dict:
    """Build a valid product row."""
    counts = dict.fromkeys(["safetystocklevel", "reorderpoint", "daystomanufacture"], 1)
    return {
        "productid": product_id,
        "productnumber": "P",
        "name": name,
        "standardcost": 1.0,
        "listprice": 2.0,
        **counts,
    }


def make_offer(offer_id: int) -> dict:
    """Build a valid special offer row."""
    return {
        "specialofferid": offer_id,
        "discountpct": 0.0,
        "minqty": 0,
        "startdate": JANUARY_5,
        "enddate": JANUARY_5,
    }


def build_extract_rows(
    records_by_table: Mapping[str, list[tuple[datetime, dict]]],
) -> RowsByTable:
    """Build numbered raw rows from (extract time, row) pairs. ``modifieddate`` defaults to January 5."""
    return {
        table: [
            {
                "modifieddate": JANUARY_5,
                **row,
                "extracted_at": extracted_at,
                "record_no": record_no,
            }
            for record_no, (extracted_at, row) in enumerate(records)
        ]
        for table, records in records_by_table.items()
    }


def only(rows_by_table: RowsByTable, predicate: Callable[[dict], bool]) -> RowsByTable:
    """Filter each table's rows by ``predicate``."""
    return {
        table: [row for row in rows if predicate(row)]
        for table, rows in rows_by_table.items()
    }


def write_archive(archive_dir: Path, rows_by_table: RowsByTable) -> str:
    """Write the rows as a Parquet extract archive. Omitted tables are written empty."""
    archive_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLE_SPECS:
        fields = [
            (column, ARROW_TYPES[type(values[0])])
            for column, values in _get_column_choices(table).items()
        ]
        schema = pa.schema(
            [
                *fields,
                ("extracted_at", pa.timestamp("us", "UTC")),
                ("record_no", pa.int64()),
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(table, []), schema),
            archive_dir / f"{table}.parquet",
        )
    return str(archive_dir)


def write_jsonl_file(output_dir: Path, rows: Iterable[dict | str]) -> Path:
    """Write a new JSON Lines file to ``output_dir``. String rows are written verbatim."""
    output_dir.mkdir(parents=True, exist_ok=True)
    lines = (
        row if isinstance(row, str) else json.dumps(row, default=datetime.isoformat)
        for row in rows
    )
    path = output_dir / f"{uuid.uuid4().hex}.json"
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def write_landing_files(landing_dir: Path, rows_by_table: RowsByTable) -> str:
    """Write one JSON Lines file per source to the landing directory, omitting null fields."""
    for source, table in RAW_TABLE_BY_SOURCE.items():
        source_rows = (
            row
            for row in rows_by_table.get(table, [])
            if row.get("source_table", source) == source
        )
        write_jsonl_file(
            landing_dir / source,
            (
                {name: value for name, value in row.items() if value is not None}
                for row in source_rows
            ),
        )
    return str(landing_dir)
