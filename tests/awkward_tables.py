"""Generate small input tables that satisfy the table constraints while covering as many edge cases as possible.

Every key column has nulls, duplicates and a hot key on about a third of the rows. IDs include the 64-bit limits,
and timestamps include ties, rule boundaries and a daylight-saving gap. All names, log lines and deliberately
corrupted CSV text are synthetic test data.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_BOM = "\N{BYTE ORDER MARK}"
_DAYS = [datetime(2023, 12, 31), datetime(2024, 2, 28), datetime(2024, 2, 29)] + [
    datetime(2024, 3, day) for day in (1, 2, 8, 9, 10, 11)
]
_DELAYS = [
    timedelta(hours=hours, microseconds=microseconds)
    for hours in (0, 1, 24, 72)
    for microseconds in (0, 0, 1)
]
_NAMES = [
    *[
        None,
        "",
        " \t",
        "Ana Lima",
        "ana  lima",
        " ANA\N{NO-BREAK SPACE}LIMA\r\n",
        "Lima Ana",
        "Ana Lima",
    ],
    *[
        'Bo "B", Ek',
        "Zoë Roux",
        "Zoe\N{COMBINING DIAERESIS} Roux",
        "ZOË ROUX",
        "Иво Рак",
        "иво рак",
        "a\\b 🎟",
    ],
]
_LOG_FILES = ["a.log", "a.log", "b.log", "c/a.log"]
_MESSAGES = [
    "Duplicate barcodes found ",
    "Orders without barcodes found  ",
    "Orders without barcodes found",
]
_BARCODE_HEADERS = ["barcode,order_id"] * 6 + [
    '"order_id","barcode"',
    "barcode,note,order_id,barcode",
    "code,order_id",
]
_ORDER_HEADERS = ["order_id,customer_id"] * 6 + [
    'customer_id,"",order_id,barcode',
    "order_id,Customer_id",
]
_TEXT_FIELDS = [
    "A7",
    "A7",
    "a7",
    " A7",
    "007",
    "7",
    "",
    '""',
    '"x,""y"""',
    "it's",
    "b\\",
    "1.5e3",
    "TRUE",
    "é\rz",
]
_NUMBER_FIELDS = ["1", "1", "2", '"3"', "-4", "01", "", '""']
_BAD_LINES = [
    '1,2"',
    '"1,2',
    '"1"x,2',
    "1",
    "1,2,3,4,5",
    " 1, 2",
    "1.0,1e2",
    "9" * 19 + "," + "9" * 19,
    " ",
    "١,١",
]
_BAD_FILES = [
    None,
    "",
    "\n\r\n",
    _BOM,
    'b"c,order_id\n1,2',
    "barcode;order_id\n1;2",
    "order_id,barcode,customer_id",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    return _TableGenerator(Random(seed)).tables()


class _TableGenerator:
    def __init__(self, rng: Random):
        self.random = rng

    def tables(self) -> dict[str, list[tuple]]:
        choice = self.random.choice
        return {
            "barcodes": [
                (seq, self.barcode(), self.order(), *self.two_times())
                for seq in self.ids(420)
            ],
            "ticket_orders": [
                (seq, self.order(hot=8), self.customer(), *self.two_times())
                for seq in self.ids(170)
            ],
            "ticket_customers": [
                (key, choice([*_NAMES, *_NAMES[3:6]]))
                for key in (_LOWEST, *range(2, 40))
            ],
            "barcode_changes": self.changes(self.barcode, self.order),
            "order_changes": self.changes(self.order, self.customer),
            "csv_drops": self.drops(),
            "error_log": [
                (seq, choice(_LOG_FILES), self.log_line()) for seq in self.ids(400)
            ],
            "reseller_labels": [
                (key, choice([True, False, False, None]))
                for key in (3, 5, 10, 11, 20, 27, 77)
            ],
        }

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-(2**40), 2**40, 2**28), count)

    def key(self, hot: int, key_range: range, rare_keys: list[int]) -> int | None:
        choices = [
            hot,
            None,
            self.random.choice(rare_keys),
            self.random.choice(key_range),
        ]
        return self.random.choices(choices, [30, 10, 3, 57])[0]

    def barcode(self) -> int | None:
        return self.key(
            900,
            range(2**16 - 170, 2**16 + 170),
            [_LOWEST, _LOWEST + 1, -1, 0, _HIGHEST - 1, _HIGHEST],
        )

    def order(self, hot: int = 7) -> int | None:
        return self.key(hot, range(110), [_LOWEST, _HIGHEST, 7, 8])

    def customer(self) -> int | None:
        return self.key(4, range(35), [_LOWEST, _HIGHEST])

    def time(self) -> datetime:
        minutes = self.random.choice([0, 110, 120, 125, 130, 140, 150, 180, 1430])
        return self.random.choice(_DAYS) + timedelta(
            minutes=minutes, microseconds=self.random.choice([0, 0, 0, 1])
        )

    def two_times(self) -> tuple[datetime | None, datetime]:
        event_time = self.time()
        return (
            None if self.random.random() < 0.1 else event_time
        ), event_time + self.random.choice(_DELAYS)

    def changes(self, key_fn, value_fn) -> list[tuple]:
        rows = [
            (seq, key_fn(), value_fn(), self.random.random() < 0.25, self.time())
            for seq in self.ids(140)
        ]
        rows += self.random.choices(rows, k=15) + rows[:1] * 15
        self.random.shuffle(rows)
        return rows

    def drops(self) -> list[tuple]:
        pairs = [
            (self.file(_BARCODE_HEADERS, 14), self.file(_ORDER_HEADERS, 5))
            for _ in range(70)
        ]
        long_file = "barcode,order_id\n" + "".join(
            f"L{line % 4100},{line % 3}\n" for line in range(4200)
        )
        pairs += [
            (long_file, "order_id,customer_id\n1,5\n2,\n"),
            (None, ""),
            ("", None),
            *pairs[:3],
            *pairs[:1] * 12,
        ]
        return [
            (drop_id, self.time(), "barcodes.csv", barcodes, "orders.csv", orders)
            for drop_id, (barcodes, orders) in zip(
                self.ids(len(pairs)), pairs, strict=True
            )
        ]

    def file(self, headers: list[str], max_lines: int) -> str | None:
        choice = self.random.choice
        if self.random.random() < 0.15:
            return choice(_BAD_FILES)
        header = choice(headers)
        value_pools = [
            _NUMBER_FIELDS if "_id" in name else _TEXT_FIELDS
            for name in header.split(",")
        ]
        lines = [
            ",".join(map(choice, value_pools))
            for _ in range(self.random.randint(1, max_lines))
        ]
        lines.insert(
            self.random.randint(0, len(lines)),
            choice(_BAD_LINES) if self.random.random() < 0.2 else "",
        )
        eol = choice(["\n", "\r\n"])
        return (
            choice(["", "", _BOM, eol, _BOM + eol * 2])
            + eol.join([header, *lines])
            + choice(["", eol])
        )

    def log_line(self) -> str:
        choice = self.random.choice
        first_id, second_id = (
            choice(["None", "7", "8", "-3", "012", "500", "9" * 19]) for _ in range(2)
        )
        ts = choice(
            [
                "2024-03-10 02:30:00,007",
                "2024-02-29 23:59:59,999",
                "2024-03-01 00:00:00,000",
            ]
        )
        message = choice(_MESSAGES)
        header = f"{ts} - app - WARNING - run.py:1 - {message}"
        duplicate = f'"barcode": {first_id}, "order_id": {second_id}'
        orphan = f'"order_id": {first_id}, "customer_id": {second_id}, "barcode": None'
        malformed = [
            *[
                "",
                orphan[:-2],
                f"{duplicate} ",
                f"{duplicate}\r",
                duplicate.upper(),
                header[:35],
                f"{ts} - a - b - c - ",
            ],
            *[
                f"2023-02-29{header[10:]}",
                header.replace("app", "my app"),
                f"{ts} - a - b - c - Stopped - {message}",
            ],
        ]
        return choice(
            [
                header,
                header,
                duplicate,
                duplicate,
                orphan,
                orphan,
                orphan,
                choice(malformed),
                choice(malformed),
            ]
        )
