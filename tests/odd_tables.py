"""Small edge-case tables: nulls, duplicates, hot keys, ties, malformed text and boundary values.

All data is synthetic, including the phone numbers, posts and corrupted messages.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import utc
from tillflow.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}

BIG_ID = 2**53 + 1
TEXTS = [
    None,
    *"|| |Lyon|lyon| Lyon|Lyon |null|#x|a,b|a;b|a\tb|a\nb|a\r\nb|é😀|\\|a\\".split("|"),
]
TEXTS += ['"', '12" tall', '"a"']
NUMBERS = [
    None,
    *"1|2|3|5|15|20|0|-1|+10|007|1.005|0.5|-2.5|.5|7.|4.9525|14.995|20.004".split("|"),
]
NUMBERS += (
    "| 2 |\t2|2\n|1e2|12,50|$1|n/a|.|-|１|0.0000005|2147483647|2147483648|NaN".split(
        "|"
    )
)
DATES = [
    None,
    "",
    "2010-12-31",
    "2011-12-31 23:59:59",
    " 2011-03-13 02:30:00 ",
    "2012-02-29",
]
DATES += ["2011-02-29", "2011-01-01 24:00:00", "2011-1-5", "01/12/2010 12:29"]
DATES += ["2011-01-05T10:00:00"]
STATES = [None, "", "MA", "MA", "MA", "ma", "MA ", " MA", "AK", "KY"]
PRODUCT_IDS = [
    None,
    "",
    "  ",
    " 12345 ",
    "12345X",
    "1234",
    "123456",
    "１２３４５",
    "12345\n",
]
PRODUCT_IDS += [str(product_id) for product_id in range(12340, 12348)]
POSTAL_CODES = [
    None,
    "",
    "7",
    "75001",
    "75001",
    "75002",
    "06000",
    " 7500",
    "N/A",
    "%2",
    "=*",
    "é1",
]
HASHTAGS = [
    "#",
    "#promo",
    "#Promo",
    "#a,",
    "(#a)",
    "x\n#b",
    "#😀",
    "#\uffff",
    "#a\xa0#b",
]
HASHTAGS += [f"#t{i}" for i in range(40)]
WORDS = [
    "",
    "",
    "la",
    "banane",
    "Banane",
    "BANANES",
    "straße",
    "a,1)",
    "x\ty",
    "é\r",
    "a\u2028b",
]
EVENT_DATES = [
    "2020-04-09T09:14:59.999Z",
    "2020-04-09T09:15:00Z",
    "2020-04-09T11:29:59+02:00",
]
EVENT_DATES += [
    "2020-04-09T23:45:00",
    "2020-04-10",
    "1969-12-31T23:59:59.5Z",
    None,
    17,
    "",
]
EVENT_DATES += ["2020-02-30", "09/04/2020", "2020-04-09 09:00:00", "2020-04-09T09:00Z"]
JSON_COUNTS = [
    0,
    0,
    1,
    1,
    7,
    7,
    300,
    300,
    -1,
    2**31 - 1,
    2**31,
    1.0,
    "3",
    None,
    True,
    [1],
]
NON_OBJECT_JSON = [
    None,
    "",
    "17",
    "null",
    "[]",
    '[{"lang":"fr"}]',
    "timed out",
    "{'lang':'fr'}",
]
NON_OBJECT_JSON += [
    '{"lang":"fr","id":"1"',
    '{"lang":"fr","orderid":"1"} x',
    '{"lang":"fr"},{}',
]
START = utc("2020-04-09 09:00:00")


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(
    data_dir: Path, tables: dict[str, list[tuple]], num_files: int = 3
) -> str:
    """Write each table to the data directory, splitting rows round-robin across Parquet files."""
    for name in SCHEMAS:
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True)
        for part in range(num_files):
            rows = tables.get(name, [])[part::num_files]
            pq.write_table(make_arrow_table(name, rows), path / f"part-{part}.parquet")
    return str(data_dir)


def build(seed: int = 1) -> dict[str, list[tuple]]:
    generator = _EdgeCaseGenerator(seed)
    return {name: getattr(generator, name)() for name in SCHEMAS}


class _EdgeCaseGenerator(random.Random):
    def rows(self, count: int, *choices) -> list[tuple]:
        """Sample rows from one list of values per column, then duplicate every tenth row."""
        rows = [tuple(map(self.choice, choices)) for _ in range(count)]
        return rows + rows[::10]

    def message(self, fields: dict[str, list]) -> str | None:
        if self.random() < 0.1:
            return self.choice(NON_OBJECT_JSON)
        payload = {name: self.choice(values) for name, values in fields.items()}
        return json.dumps(
            {name: value for name, value in payload.items() if self.random() < 0.95}
        )

    def sentence(self, vocabulary: list[str], max_words: int) -> str:
        return " ".join(self.choices(vocabulary, k=self.randint(0, max_words)))

    def separated_line(self, delimiter: str, *choices) -> str:
        values = [(self.choice(values) or "").replace("\n", "") for values in choices]
        line = delimiter.join(
            (
                '"' + value.replace('"', '""') + '"'
                if {delimiter, '"'} & set(value)
                else value
            )
            for value in values
        )
        return self.choice(
            [*[line] * 8, line[: self.randrange(len(line))], line + delimiter, " "]
        )

    def shop_orders(self):
        times = [
            None,
            START,
            START - timedelta(microseconds=1),
            utc("2020-04-13 00:10:00"),
        ]
        times += [
            utc("1969-12-31 23:55"),
            utc("2019-03-10 02:30"),
            utc("2019-11-03 04:00"),
        ]
        prices = [
            None,
            0.0,
            -3.5,
            1.005,
            2.675,
            0.495,
            15.0,
            2.0,
            1e7,
            float("nan"),
            float("inf"),
        ]
        counts = [None, 0, 1, 1, 2, 3, -1, -7, 14, 15, -(2**31)]
        ids = [*range(1, 70), *[1] * 10, BIG_ID]
        columns = [range(12), [None, 7, 10], times, TEXTS, STATES, POSTAL_CODES, TEXTS]
        return self.rows(130, ids, *columns, prices, counts, counts)

    def order_lines(self):
        order_ids = [None, *range(1, 80), *[1] * 40, BIG_ID]
        line_ids = range(-(10**5), 10**6, 4_000)
        return self.rows(600, line_ids, order_ids, PRODUCT_IDS, NUMBERS, NUMBERS[:-3])

    def products(self):
        return self.rows(
            25, PRODUCT_IDS, TEXTS, [None, "", "AR", "Él"], [None, "", "Y"]
        )

    def invoice_lines(self):
        files = [
            "2010-12-06.csv",
            "2011-01-20.csv",
            "2011-07-01.csv",
            "2011-07-02 é+[1].csv",
        ]
        countries = [
            None,
            "",
            "France",
            "France",
            "france",
            "USA ",
            "USA",
            "United Kingdom",
        ]
        columns = [
            TEXTS,
            TEXTS,
            NUMBERS,
            TEXTS,
            NUMBERS,
            DATES,
            NUMBERS[:-3],
            NUMBERS,
            countries,
        ]
        clean = [
            ["1"],
            [str(BIG_ID), "1"],
            ["9" * 20],
            [None, ""],
            ["1", "2.5"],
            ["2011-01-05"],
        ]
        clean += [
            ["2.5"],
            ["1", "2011-01-05"],
            ["USA"],
            ["2011-01-05", "2011-01-05 10:00:00"],
        ]
        return self.rows(500, files, *columns, DATES) + self.rows(
            9, ["2011-06-30.csv"], *clean
        )

    def customer_phones(self):
        numbers = [
            None,
            "",
            "0639980001",
            "\t0639980002\n",
            "\x010639980003 ",
            "0639980004\xa0",
        ]
        numbers += [
            "+33639980005",
            "06399800061",
            "063998000７",
            "0639980008\n0639980008",
        ]
        return self.rows(16, range(14), numbers)

    def addresses(self):
        communes = [*TEXTS, "ßen", "évian", "\tcaen\n", "CAEN"]
        sources = [None, "", "OSM", "OD", "O+O", "CAD", "C+O", "osm"]
        coords = [None, "", "48.85", " -90 ", "90.01", "180", "-180.5", "48,85", "1e1"]
        ids = ["", "a", "A", *map(str, range(30))]
        return self.rows(
            200, ids, TEXTS, TEXTS, POSTAL_CODES, communes, sources, coords, coords
        )

    def tweets(self):
        times = [
            START + timedelta(seconds=s)
            for s in (-0.001, 0, 14.9, 15, 179, 180, 900, 2700)
        ]
        texts = [None, *(self.sentence(HASHTAGS + WORDS, 4) for _ in range(900))]
        texts += [" ".join(HASHTAGS[20:])] * 3
        id_lists = [
            None,
            [],
            [None],
            [1, 1, 2],
            *([self.randrange(25)] for _ in range(9)),
        ]
        languages = [None, "", "fr", "fr", "en", "FR", "fr "]
        columns = [times, times, languages, texts, id_lists, [None, 0, 3, -1]]
        return self.rows(160, [*range(120), BIG_ID], range(15), *columns)

    def topic_records(self):
        ids = [None, "", 7, "7", "07", BIG_ID, *map(str, range(25))]
        fields_by_topic = {
            "tweets": {
                "event_date": EVENT_DATES,
                **dict.fromkeys(["id", "userid"], ids),
                "lang": ["en", "fr", "fr", "fr", "FR", "de", None],
                **dict.fromkeys(
                    ["text", "name", "screenName", "location", "City", "city"], TEXTS
                ),
                **dict.fromkeys(
                    ["followersCount", "retweetCount", "favoriteCount"], JSON_COUNTS
                ),
                "Zipcode": [*POSTAL_CODES, 75001, "99999"],
                "State": ["FR", "FR", "fr", None],
            },
            "places": {
                "Zipcode": JSON_COUNTS,
                "City": TEXTS,
                "State": [25, "MA"],
                "state": ["x"],
            },
            "orderline": {
                **dict.fromkeys(["orderid", "customerid", "campaignid"], ids),
                "orderdate": ["", "09/04/2020"],
                "city": TEXTS[:6],
                "state": STATES,
                "totalprice": [None, 1, 0.5, -2.5, 1.005, 0.145, 1e3, "10"],
                "numunit": [*JSON_COUNTS, 100],
            },
            "Tweets": {"lang": ["fr"], "id": ids},
        }
        seconds = [0, 0, 14.999, 15, 599.999, 600, 900, 3000, 3000, 86_400]
        offsets = [
            *range(60),
            *range(2**22 - 3, 2**22 + 3),
            2**23,
            2**43 - 1,
            2**43,
            2**60,
        ]
        return [
            (
                topic,
                partition,
                offset,
                self.choice([None, "", "1"]),
                self.message(fields),
                ts,
            )
            for topic, fields in fields_by_topic.items()
            for partition in range(6 if topic == "tweets" else 2)
            for offset in self.sample(offsets, 60)
            for ts in [START + timedelta(seconds=self.choice(seconds))]
        ]

    def group_offsets(self):
        commits = [
            ("a", "tweets", 0, 30),
            ("a", "tweets", 1, -5),
            ("a", "places", 0, 2**61),
        ]
        commits += [
            ("b", "tweets", 0, 2**22),
            ("b", "tweets", 9, 3),
            ("b", "gone", 0, 1),
        ]
        commits += [("c", "tweets", 0, 30), ("A", "orderline", 1, 0)]
        return [(*commit, START) for commit in commits]

    def order_cells(self):
        row_keys = ["", "007", "tmp-1", *map(str, range(30))]
        qualifiers = [
            "customerid",
            "campaignid",
            "orderdate",
            "city",
            "state",
            "State",
            "note",
        ]
        times = [
            START + timedelta(seconds=seconds) for seconds in (-60, 0, 3000, 10**6)
        ]
        cell_keys = sorted(
            set(
                self.rows(
                    400, row_keys, ["orders", "orders", "audit"], qualifiers, times
                )
            )
        )
        return [(*cell_key, self.choice(STATES[1:]), ts) for *cell_key, ts in cell_keys]

    def journey_writes(self):
        ttl_cutoff = utc("2020-04-12") - timedelta(seconds=10_000_000)
        times = [
            ttl_cutoff + timedelta(seconds=seconds) for seconds in (-1, 0, 1e-6, 10**6)
        ]
        journey_ids = ["", "a", "A", *map(str, range(40))]
        rows = self.rows(
            90, journey_ids, TEXTS, [None, START], [None], [None, True], TEXTS, times
        )
        writes = [(write_id, *row) for write_id, row in enumerate(rows)]
        return writes + writes[::7]

    def file_lines(self):
        ids = [*map(str, range(12)), "", " 1", "+7", "id", str(2**63 - 1), str(2**63)]
        countries = ["", "France", "Korea, South"]
        invoice_cols = [
            ids,
            TEXTS,
            TEXTS,
            TEXTS,
            NUMBERS,
            DATES,
            NUMBERS[:-3],
            TEXTS,
            countries,
            DATES,
        ]
        order_cols = [
            ids,
            ["1", str(BIG_ID), "2.5", "3.0"],
            ["", "+07"],
            DATES,
            TEXTS,
            STATES,
        ]
        order_cols += [
            ["01485", "7"],
            ["CB"],
            ["", "12.50", "3", "12345678901.5"],
            ["1"],
            NUMBERS,
        ]
        line_factories = {
            "spool": lambda: self.separated_line(",", *invoice_cols),
            "exports": lambda: self.separated_line(";", *order_cols),
            "notes": lambda: self.sentence(WORDS, 5),
        }
        file_names = [
            "orders_test_1.csv",
            "orders_test é+%20[2].csv",
            "orders_test.csv",
        ]
        file_names += ["Orders_test_3.csv", "orders_test_4.csv.tmp"]
        rows = []
        for folder, make_line in line_factories.items():
            rows.append(
                (folder, "orders_test_header_only.csv", 1, "id,InvoiceNo", START)
            )
            for name, first_line in zip(
                file_names, ["id,InvoiceNo", "", make_line(), "id", "id"]
            ):
                lines = [first_line, *(make_line() for _ in range(50)), "", first_line]
                rows += [
                    (folder, name, 3 + 2 * i, text, START)
                    for i, text in enumerate(lines)
                ]
        self.shuffle(rows)
        return rows

    def documents(self):
        texts = [None, "", "\n", "  \n a  b  \n"]
        texts += [
            "\n".join(self.sentence(WORDS, 6) for _ in range(3)) for _ in range(20)
        ]
        return [
            (doc_id, text, "fr", "made up", None) for doc_id, text in enumerate(texts)
        ]
