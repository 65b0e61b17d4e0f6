"""Test input tables with synthetic edge-case rows that a clean dataset would not contain."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyard.plans.orders.uploads import HEADER
from tallyard.sources.tables import SCHEMAS, SPEND_CATEGORIES

FIRST_EDGE_CASE_ID = 10**12

_NON_NULL_COLUMNS = {
    "order_uploads": ["uploaded_at"],
    "review_dump": ["raw_line"],
    "word_lists": ["word"],
    "phrase_lists": ["phrase", "weight"],
    "shopper_visits": ["cust_id"],
    "shopper_spend": ["cust_id"],
    "league_matches": ["home_team_name", "season"],
    "league_standings": ["season", "team_name"],
    "metro_pages": ["url", "fetched_at"],
}
_HOT_KEYS = {
    "order_lines": "customer_id",
    "food_reviews": "product_id",
    "shopper_visits": "cust_id",
    "league_matches": "home_team_name",
}

_BASE_ORDER_LINE = {
    "order_date": "7/31/17",
    "customer_id": "C odd",
    "category": "Technology",
}
_BASE_CUSTOMER = {"customer_id": "C odd", "segment": "Consumer", "sales_region": "West"}
_NAMES = [
    'a, "b"',
    " padded ",
    "back\\slash\\",
    "NA",
    "",
    "two\r\nlines\n",
    "lone\rreturn",
    "#𝄞",
]
_DATES = [
    "1/5/98",
    "12/31/68",
    "1/1/69",
    "2/30/16",
    "1/5/2016",
    " 1/5/16",
    "1/5/16\n",
    "١/٥/١٦",
]
_TEXTS = [
    "",
    " \t\n",
    "good",
    "the and of",
    "one<br />two 1,200.50 3.x a.k.a. < never closed",
    "I don't like it, BUT it's not very bad... isn’t it good???",
    "'don't' don't,i'm sugar-free o'clock !!!!!! so so so good",
    "ΟΔΟΣ İstanbul cafe\u0301 café x\u00a0y ½ ² 𝒜don't 😀good",
    "but good but bad ??",
    "find " * 600,
]
_CSV_RECORD_TEMPLATE = (
    "{},O-1,1/2/16,1/3/16,Ground,C odd,P,Technology,Phones,{},1.5,2,0,-3"
)
_UPLOADS = [
    None,
    "\ufeff\r\n\n",
    " ",
    HEADER,
    HEADER.replace(",", ";") + "\n1;2",
    "\n".join(
        [HEADER, _CSV_RECORD_TEMPLATE.format(1, "iso").replace("1/2/16", "2016-01-02")]
    ),
    "\r\n".join(
        [
            "\ufeff",
            HEADER,
            _CSV_RECORD_TEMPLATE.format(1, '"a ""b"",\r\n\r\nc"'),
            "",
            _CSV_RECORD_TEMPLATE.format(2, '24" wide\\'),
            _CSV_RECORD_TEMPLATE.format(-3, '"NA"'),
            _CSV_RECORD_TEMPLATE.format(2**63, "too large"),
            _CSV_RECORD_TEMPLATE.format("NA", "no id"),
            _CSV_RECORD_TEMPLATE.format(4, "one,too many"),
            _CSV_RECORD_TEMPLATE.format(5, "exponent").replace("1.5", "1e5"),
            _CSV_RECORD_TEMPLATE.format(6, '"closed" early'),
            '""',
            _CSV_RECORD_TEMPLATE.format(1, " corrected "),
            _CSV_RECORD_TEMPLATE.format(7, '"never closed'),
        ]
    ),
]
_REVIEW_DUMP_LINES = [
    b"product/productId: NULL\r",
    b"  review/text:",
    b"caf\xe9 review/score: 1.0",
    b"",
    b"\tReview/text: still the text ",
    b"review/text: second text",
    b"review/summary: left out",
    b"and so is this",
    b"review/score:",
    b"product/productId:P2",
    b"review/userId: NULL",
    b"review/userId: U2",
]
_HTML_HEADER_ROW = "<tr><th>Metropolitan area<th>2021<th>Population<th>2021"
_PAGES = [
    "<p>wikitable</p>",
    "<table class=wikitable></table>",
    "<table class=wikitable><tr><th>City</th></tr><tr><td>x</td></tr></table>",
    f"""<!-- <table class=wikitable><tr><td>no --><script>'<table class="wikitable">'</script>
        <table data-class=wikitable><tr><td>no</table>
        <TABLE title="a > b" CLASS='sortable wikitable'>{_HTML_HEADER_ROW}
        <TR><TD rowspan=9>&nbsp;A &amp; B<!-- c -->, XY<td colspan="2">1,000<td>2<td>surplus
        <tr><td><table><tr><td>2</td><td>,5</td></tr></table>00<td>3<sup>[1]</sup>
        <tr></tr><tr><td>-1.5<td>7 < 8</TABLE>""",
    f"<table class=wikitable>{_HTML_HEADER_ROW}"
    + "<tr><td>Flat<td>5<td>1<tr><td>Flat<td>5<td>2" * 2,
    f"<table class=wikitable>{_HTML_HEADER_ROW}"
    + "".join(f"<tr><td>Line<td>{n}<td>{n}" for n in "1234"),
]


def _make_spend_row(cust_id: str, *amounts: float | None) -> dict:
    return {"cust_id": cust_id} | {
        f"purch_{c}": a for c, a in zip(SPEND_CATEGORIES, amounts)
    }


EDGE_CASE_ROWS = {
    "order_lines": [
        *[
            {**_BASE_ORDER_LINE, "order_id": "O odd", "product_name": name}
            for name in _NAMES
        ],
        *[
            {
                **_BASE_ORDER_LINE,
                "order_date": day,
                "ship_date": day,
                "sales_amount": -0.5,
            }
            for day in _DATES
        ],
        {
            **_BASE_ORDER_LINE,
            "order_id": "",
            "category": "Only nulls",
            "sub_category": "",
        },
        {},
    ],
    "order_customers": [_BASE_CUSTOMER | {"postal_code": "007"}] * 2,
    "order_returns": [
        {"order_id": "O odd"},
        {"order_id": "O odd"},
        {"order_id": "no order"},
    ],
    "order_uploads": [
        {"uploaded_at": datetime(2018, 6, 1), "csv_text": text} for text in _UPLOADS
    ],
    "review_dump": [{"raw_line": line} for line in _REVIEW_DUMP_LINES],
    "food_reviews": [
        *[{"score": "1.0", "user_id": "", "review_text": text} for text in _TEXTS],
        {},
    ],
    "word_lists": [
        {"list_name": "valence", "word": "but", "weight": 0.5},
        {"list_name": "booster", "word": "not", "weight": -0.293},
        {"list_name": "contraction", "word": "o'clock"},
    ],
    "shopper_visits": [
        {"cust_id": "nulls"},
        {
            "cust_id": "odd",
            "week_no": -0.5,
            "brand": "",
            "age_bins": "18-29 ",
            "kids": 40,
        },
    ],
    "shopper_spend": [
        _make_spend_row("nulls"),
        _make_spend_row("zero", *[0.0] * 13),
        _make_spend_row("refund", 5.0, -5.0),
        _make_spend_row("odd", 30.0, -10.0),
        _make_spend_row("odd", 30.0, -10.0),
    ],
    "league_matches": [
        {
            "season": "2015-2016",
            "tier": 1,
            "home_team_name": "Odd LadWomenies\t",
            "attendance": 1,
        },
        {
            "season": "2019-2020",
            "tier": 1,
            "home_team_name": "Odd",
            "match_date": date(2020, 1, 1),
        },
        {
            "season": "2019-2020",
            "tier": 1,
            "home_team_name": "Women",
            "attendance": 10**9,
        },
    ],
    "league_standings": [
        {"season": "2015-2016", "tier": 2, "team_name": "Odd Belles", "points": -3},
        {"season": "2015-2016", "tier": 1, "team_name": "Odd", "points": 9},
        {"season": "2019-2020", "tier": 1, "team_name": "Ödd", "points": -1},
    ],
    "metro_pages": [
        {"url": f"odd-{index}", "fetched_at": datetime(2025, 1, 1), "html": page}
        for index, page in enumerate(_PAGES)
    ],
}


def write_tables(
    schema_dir: Path, output_dir: Path, rows_by_table: dict[str, list[dict]]
) -> None:
    """Write each input table using its schema from ``schema_dir``, generating missing integer IDs."""
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(schema_dir, name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )


def build_arrow_table(schema_dir: Path, name: str, rows: list[dict]) -> pa.Table:
    schema = pq.read_schema(Path(schema_dir) / f"{name}.parquet")
    if pa.types.is_integer(schema[0].type):
        rows = [
            {schema[0].name: FIRST_EDGE_CASE_ID + 7 * n} | row
            for n, row in enumerate(rows)
        ]
    return pa.Table.from_pylist(rows, schema)


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    rng = random.Random(1)
    rows_by_table = {}
    for name in SCHEMAS:
        rows = pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        nullable_fields = [
            field
            for field in list(rows[0])[1:]
            if field not in _NON_NULL_COLUMNS.get(name, [])
        ]
        hot_key_override = (
            {_HOT_KEYS[name]: rows[0][_HOT_KEYS[name]]} if name in _HOT_KEYS else {}
        )
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(hot_key_override)
            # Don't inject nulls into customers: rows for one customer must remain exact duplicates.
            if name != "order_customers":
                row.update(
                    {field: None for field in nullable_fields if rng.random() < 0.02}
                )
        rng.shuffle(rows)
        rows_by_table[name] = rows + EDGE_CASE_ROWS.get(name, [])
    write_tables(source_dir, output_dir, rows_by_table)
