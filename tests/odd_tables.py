"""Small source tables with nulls, ties, duplicates and boundary values.

All data is synthetic, including the deliberately corrupted lines.
"""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docloom.domain.tables import ORDER_TABLES, SCHEMAS, SNAPSHOT_COMMIT
from docloom.domain.warehouse import LAYOUTS
from docloom.sources import delimited

CUSTOMER_IDS = [
    "KORVANEL",
    "BRIX",
    "brix",
    " BRIX ",
    " ",
    "",
    "\N{NO-BREAK SPACE}\t",
    "\N{EM SPACE}Zed",
    "ÅKE",
]
COUNTRIES = [
    "Avenor",
    "Avenor",
    "avenor",
    "Brelund",
    "BRELUND",
    "Brelund ",
    "Fjørlund",
    "Dravenny",
    "",
    None,
]
NAMES = [
    "Sea-food Market",
    "deli🧀eee",
    'O\'Neil "Foods"',
    "x" * 256,
    "🧀" * 257,
    "Cre\N{COMBINING GRAVE ACCENT}me",
    "\\N",
    "\\\\n\\",
    "NULL",
    "a\tb\r\nc",
    "# no comment",
    "  padded  name ",
    "\\E\\B",
    "nul\0",
    "",
    " ",
    None,
]
WORDS = "Smoked sea salt food with olive oil honey cheese chées choc Pop tea crème pepper herring crab".split()
CATEGORY_NAMES = ["Drinks", "Drinks", "Catch", "drinks", "Grower's Choice", "", None]
PRICES = [
    Decimal(price)
    for price in (
        "0",
        "0.01",
        "0.50",
        "-2.50",
        "10.25",
        "51",
        "2500",
        "131072.12",
        "99999999.99",
    )
]
QUANTITIES = [-13, 0, 1, 1, 3, 10, 30, 2**31]
DISCOUNTS = [
    Decimal(rate) for rate in ("0", "0", "0.10", "0.50", "1", "-0.05", "1.50", "9.99")
]
TIMESTAMPS = [
    datetime.fromisoformat(timestamp)
    for timestamp in (
        "1969-12-31 23:59:59.5",
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-01-31 23:00",
        "2024-02-29",
        "2024-03-10 02:30",
        "2024-10-03",
        "2024-11-03 01:30",
        "2024-12-18 15:30",
        "2024-12-31",
    )
] + [None]
XML_DESCRIPTIONS = [
    '<a:ProductDescription xmlns:a="urn:example:catalog"><a:Summary/><a:Summary><a:p> x <b>y</b><!-- z -->'
    "<![CDATA[<&>]]>&amp;&#233;</a:p><a:p>later</a:p></a:Summary><a:Picture><a:Angle/></a:Picture>"
    "<a:Specifications><Material>Tin</Material></a:Specifications></a:ProductDescription>",
    '<?xml version="1.0" encoding="ISO-8859-1"?><ProductDescription xmlns="urn:example:catalog">'
    "<Manufacturer><Name>Café</Name></Manufacturer><Specifications><Material>Tin</Material></Specifications>"
    "</ProductDescription>",
    '<c:ProductDescription xmlns:c="urn:other"><c:Summary><c:p>no</c:p></c:Summary></c:ProductDescription>',
    '<c:ProductDescription xmlns:c="urn:example:catalog"><c:Summary>',
    "<a>&undefined;</a>",
    "",
]
# Both hierarchies contain a cycle, a self-reference and a reference to a missing parent.
PARENT_CATEGORIES = [None, 0, 1, 2, 5, 4, 6, 98, 7, 3, *range(9, 30), None]
MANAGERS = [None, 2, 3, 1, 1, 5, 97, 6]
BARCODES = ["4006381333931", "0" * 13, "9" * 19, "12x", "4006381333931\n", "", None]
UPDATED_AT_STRINGS = [
    "2024-02-29",
    "2023-02-29",
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00.123456-00:30",
    "2024-01-01T00:00:00Z",
    "2024-01-01T00:00:00+18:00",
    "2024-01-01T00:00:00+18:01",
    "2024-01-01T24:00:00",
    "2024-01-01Z",
    "2024-1-1",
    "2024-01-01\n",
    " 2024-01-01",
    "2024-01-01T00:00:00.1234567",
    "0000-01-01",
    "",
    None,
]
DOCUMENT_LINES = [
    '{"id":"a","orderId":"1","product":{"productId":1,"productName":"Caf\\u00e9"},"lineSales":1e2,"quantity":1.5}',
    ' {"id":"a","orderDate":"2024-03-10T02:30:00+01:00","employee":null,"unitPrice":0,"discount":1} ',
    '{"id":7,"orderId":null,"unitPrice":"3","quantity":true,"discount":1.01,"lineSales":-1}',
    '{"id":7,"customer":[],"product":"none"}',
    '{"ID":null,"customer":{"nick":{"a":1},"country":5},"customer.nick":1,"":[]}',
    '{"customer":{"customerId":{"inner":1}}}',
    "{}",
    "{}",
    "{} x",
    "{}]",
    "{},{}",
    "[{}]",
    "null",
    '"text"',
    "{'id':'a'}",
    '{"id":"cut',
]
ACTION_LINES = [
    *(json.dumps({"index": {"_id": doc_id}}) for doc_id in "aabbcé"),
    '{"index":{"_id":5}}',
    '{"index":[]}',
]
# Valid and malformed raw values for each field type.
CELLS = {
    delimited.TEXT: (
        [
            "SO17",
            "SSOO4x",
            "SO" + "9" * 20,
            "so5",
            "",
            '"a|""b"""',
            'in"side',
            '""',
            " É ",
        ],
        ['"open', '"a"b'],
    ),
    delimited.BIGINT: (
        ["1", "2", "01", '"2"', "-3", ""],
        ["9223372036854775808", " 1", "+1", "1.0", "1\n"],
    ),
    delimited.INT: (["2147483647", ""], ["2147483648"]),
    delimited.SMALLINT: (["-32768", ""], ["32768"]),
    delimited.UNSIGNED_BYTE: (["0", "007", "255", ""], ["256", "-1"]),
    delimited.BIT: (["0", "1", ""], ["2", "true"]),
    delimited.FLOAT: (["-1.5", "3", ""], ["1e3", ".5", "NaN"]),
    delimited.MONEY: (
        ["25.5", "-0.005", "510.00000", "999999999999999.9999", ""],
        ["1000000000000000", "0.00001"],
    ),
    delimited.DATE: (["2024-02-29", "1500-01-01", ""], ["2023-02-29", "2024-2-9"]),
    delimited.HEX_BYTES: (["00fF", ""], ["ABC", "GG"]),
}
INVALID_FILTERS = [
    "",
    "null",
    "{}",
    '["Range","LineSales",NaN,1]',
    '["Range","LineSales",true,1]',
    '["Terms","Country",[1]]',
    '["And",[["Term","Colour","x"],["Not"],["Or",[["Prefix","LineSales","1"],7]]]]',
    '["And",[["Term","Colour","x"]],"extra"]',
    '["Term","Country) OR (TRUE","x"]',
]


class _RowGenerator(random.Random):
    """Generates random rows from the value pools above. The pools are small, so duplicate keys and ties are frequent."""

    def maybe(self, values: Sequence, weight: int = 1):
        """Return a random value or None; a higher ``weight`` makes None less likely."""
        return self.choice([*values] * weight + [None])

    def words(self, max_words: int) -> str:
        separators = [" ", " ", ", ", "-", "\n"]
        return "".join(
            self.choice(WORDS) + self.choice(separators)
            for _ in range(self.randint(0, max_words))
        )

    def category(self, category_id: int, parent_id: int | None) -> tuple:
        return (
            category_id,
            parent_id,
            self.choice(CATEGORY_NAMES),
            self.choice(NAMES),
            self.maybe([b"", b"\0\xff\\N"]),
        )

    def employee(self, employee_id: int, manager_id: int | None) -> tuple:
        names = (
            self.maybe(["van Veldrane", "VELDRANE"]),
            self.maybe(["Ann"], 3),
            self.maybe(["Lead", ""]),
        )
        return (
            employee_id,
            *names,
            self.maybe([date(1500, 1, 1)]),
            None,
            None,
            None,
            self.choice(NAMES),
            manager_id,
        )

    def customer(self, customer_id: str) -> tuple:
        contact = *self.choices(NAMES, k=2), self.maybe(["head  CHEF", "o'neil-x", ""])
        address = (
            *self.choices(NAMES, k=2),
            self.maybe(["North", ""]),
            self.maybe(["1", "", "123456789"]),
        )
        return (
            customer_id,
            *contact,
            *address,
            self.choice(COUNTRIES),
            self.maybe(["(0) 1.2", "7"]),
            self.maybe(["", "1"]),
        )

    def order(self, order_id: int) -> tuple:
        customer_id = (
            self.maybe([*CUSTOMER_IDS, "C1", "C2", "gone"])
            if order_id < 200
            else "KORVANEL"
        )
        shipping = self.maybe([1, 2]), self.maybe(PRICES)
        address = (
            self.maybe(["Longtown", "🧀🧀🧀"]),
            self.maybe(["West", ""]),
            self.choice(COUNTRIES),
        )
        employee_id = self.maybe([0, 1, 2, 3, 7, 96])
        status = self.maybe(range(8))
        return (
            order_id,
            customer_id,
            employee_id,
            *self.choices(TIMESTAMPS, k=3),
            *shipping,
            *address,
            status,
        )

    def lines_of(self, order_id: int) -> list[tuple]:
        return [
            (
                order_id,
                product_id,
                self.choice(PRICES[:-1]),
                self.choice(QUANTITIES),
                self.choice(DISCOUNTS),
            )
            for product_id in self.sample([*range(14), 95], self.randint(0, 6))
        ]

    def listing(self) -> tuple:
        """Generate the columns shared by products and the product feed, from supplier through units on order."""
        foreign_keys = self.maybe([1, 2]), self.maybe([0, 1, 2, 3, 4, 99])
        return (
            *foreign_keys,
            self.maybe(["box"]),
            self.maybe(PRICES),
            self.maybe([0, 5]),
            self.maybe([0, -1, 2]),
        )

    def product(self, product_id: int) -> tuple:
        name = self.choice(
            [self.words(4), "Brand Smoked Cheese", "", "Br " + "sea food " * 40]
        )
        descriptions = self.maybe([self.words(30)], 5), (
            XML_DESCRIPTIONS[product_id] if product_id < len(XML_DESCRIPTIONS) else None
        )
        return (
            product_id,
            name,
            *self.listing(),
            self.maybe([-1, 2**31]),
            self.choice("001Y"),
            *descriptions,
        )

    def feed_entry(self, feed_no: int) -> tuple:
        id_and_name = self.maybe([self.randint(4, 100)], 2), self.maybe(
            ["Brand Smoked Cheese", "", "New"]
        )
        string_fields = (
            self.maybe("01"),
            self.choice(BARCODES),
            self.choice(UPDATED_AT_STRINGS),
        )
        return feed_no, *id_and_name, *self.listing(), self.maybe([-1]), *string_fields

    def order_document(self, order_id: int) -> tuple:
        def make_line() -> tuple | None:
            product = self.maybe(
                [(1, self.maybe([self.words(4)], 5), self.choice(CATEGORY_NAMES))], 6
            )
            return self.maybe(
                [
                    (
                        product,
                        self.choice(PRICES),
                        self.maybe(QUANTITIES),
                        self.choice(DISCOUNTS),
                    )
                ],
                9,
            )

        customer = (
            self.maybe(CUSTOMER_IDS),
            *self.choices(NAMES, k=2),
            self.choice(COUNTRIES),
        )
        employee = (
            1,
            "A",
            self.maybe(["van Veldrane", "Oskirath"]),
            self.maybe(["Field Seller", ""]),
        )
        nested_fields = (
            self.maybe([field], 7)
            for field in (
                customer,
                employee,
                [make_line() for _ in range(self.randint(0, 3))],
            )
        )
        return (
            order_id,
            self.choice(TIMESTAMPS),
            *nested_fields,
            self.maybe([Decimal(n) for n in (-1, 500, 1000, 5000)]),
        )

    def change(self, seq_no: int) -> tuple:
        commit_offset = seq_no // 3 - 20
        committed_at = datetime(2025, 1, 1) + timedelta(hours=4 * commit_offset)
        arrived_at = committed_at + timedelta(
            hours=self.choice([-0.001, 0, 9, 120, 121])
        )
        table_and_op = self.choice(
            [*["order_details"] * 6, *ORDER_TABLES, "unknown"]
        ), self.choice("ccuuudh")
        keys = map(self.maybe, (range(6), range(6), CUSTOMER_IDS, range(4), range(4)))
        row_image = tuple(
            map(
                self.maybe,
                (
                    TIMESTAMPS,
                    NAMES,
                    NAMES,
                    COUNTRIES,
                    *[NAMES] * 5,
                    PRICES,
                    QUANTITIES,
                    DISCOUNTS,
                ),
            )
        )
        return (
            seq_no,
            SNAPSHOT_COMMIT + commit_offset,
            committed_at,
            arrived_at,
            *table_and_op,
            *keys,
            self.maybe([row_image], 9),
        )

    def bulk_file(self, file_name: str, num_lines: int) -> list[tuple]:
        line_pools = cycle([ACTION_LINES, ["", " "], DOCUMENT_LINES])
        return [
            (file_name, line_no, self.choice(next(line_pools)))
            for line_no in range(1, num_lines + 1)
        ]

    def warehouse_file(self, layout: str, num_lines: int) -> list[tuple]:
        def make_line() -> str:
            cells = [
                self.choice(CELLS[field_type][self.random() < 0.01])
                for field_type in LAYOUTS[layout].values()
            ]
            return self.choice(
                ["|".join(cells)] * 20
                + ["|".join(cells[1:]), "|".join(cells) + "|", "", " \t"]
            )

        return [
            (layout, line_no, make_line(), layout)
            for line_no in range(1, num_lines + 1)
        ]

    def filter_tree(self, depth: int) -> list:
        bounds = [
            [0, None],
            [None, 25.5],
            [25.49999, 510],
            [-1e40, 51],
            [0.005, 0.00505],
        ]
        phrases = [
            "VELDRANE",
            "van veldrane",
            "veldrane van",
            "--",
            "s_1",
            "é",
            "%|",
            "",
        ]
        leaves = [
            [
                "Term",
                "Country",
                self.choice(["Avenor", "", "Fjørlund", "USA", "it's ${x} \\"]),
            ],
            ["Terms", "OrderId", self.choice([[], ["1", "17", "01", "0"]])],
            ["Terms", "ProductCategory", ["Drinks", "so5"]],
            ["Match", "EmployeeLastName", self.choice(phrases)],
            ["Prefix", "CustomerId", self.choice(["B", " ", "", "sO", "%5", "s%x"])],
            ["Range", "LineSales", *self.choice(bounds)],
        ]
        if depth == 0 or self.random() < 0.3:
            return self.choice(leaves)
        children = [self.filter_tree(depth - 1) for _ in range(self.randint(0, 3))]
        return self.choice(
            [["Not", self.filter_tree(depth - 1)], ["And", children], ["Or", children]]
        )

    def request(self, request_id: int, filter_text: str | None) -> tuple:
        buckets = [
            ("Terms", "a", "Country", None),
            ("Terms", None, "ProductCategory", 0),
            ("Sum", "a", "LineSales", 3),
        ]
        aggregations = self.choice([None, None, None, buckets, buckets, [], [None]])
        return (
            request_id,
            self.choice(["orders", "warehouse"]),
            filter_text,
            aggregations,
        )


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    generator = _RowGenerator(seed)
    filters = (
        [json.dumps(generator.filter_tree(3)) for _ in range(60)]
        + INVALID_FILTERS * 2
        + [None] * 4
    )
    tables = {
        "categories": [
            generator.category(*edge) for edge in enumerate(PARENT_CATEGORIES)
        ],
        "employees": [generator.employee(*edge) for edge in enumerate(MANAGERS)],
        "customer_accounts": [
            generator.customer(customer_id)
            for customer_id in [*CUSTOMER_IDS, *(f"C{n}" for n in range(60))]
        ],
        "order_headers": [generator.order(order_id) for order_id in range(-1, 1250)],
        "order_details": [
            line
            for order_id in [*range(-1, 90), 2**40]
            for line in generator.lines_of(order_id)
        ],
        "products": [generator.product(product_id) for product_id in range(80)],
        "product_feed": [generator.feed_entry(feed_no) for feed_no in range(160)],
        "change_log": [generator.change(seq_no) for seq_no in range(400)],
        "order_documents": [
            generator.order_document(order_id) for order_id in range(20, 1400)
        ],
        "bulk_lines": [
            ("blank", 1, "\N{EM SPACE}"),
            ("clean", 1, ACTION_LINES[0]),
            ("clean", 2, DOCUMENT_LINES[0]),
            *generator.bulk_file("a", 150),
            *generator.bulk_file("B", 91),
            *generator.bulk_file("é", 1),
        ],
        "warehouse_lines": [
            ("other", 1, "1|2", "other"),
            *generator.warehouse_file("customer", 13),
            *generator.warehouse_file("product", 13),
            *generator.warehouse_file("fact", 250),
        ],
        "search_requests": [
            generator.request(*id_and_filter) for id_and_filter in enumerate(filters)
        ],
    }
    for table_name in ("product_feed", "change_log"):
        tables[table_name] += generator.sample(tables[table_name], 40)
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


def make_order_line_change(
    seq_no: int, op: str, order_id: int | None, committed: int, arrived: int
) -> tuple:
    """Build an order line change in its own commit. ``committed`` and ``arrived`` are hours since the log's start."""
    timestamps = (
        datetime(2025, 1, 1) + timedelta(hours=hours) for hours in (committed, arrived)
    )
    return (
        seq_no,
        SNAPSHOT_COMMIT + seq_no,
        *timestamps,
        "order_details",
        op,
        order_id,
        1,
        None,
        None,
        None,
        None,
    )


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(
    directory: Path,
    tables: Mapping[str, Sequence[tuple]],
    table_names: Sequence[str] = tuple(SCHEMAS),
) -> str:
    """Write a source directory with one Parquet file per table. Tables missing from ``tables`` are written empty."""
    for table in table_names:
        write_table(directory / f"{table}.parquet", table, tables.get(table, []))
    return str(directory)
