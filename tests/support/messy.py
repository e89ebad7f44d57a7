"""Generate seeded random inputs with deliberate data quality issues. All values are synthetic.

Accounts, timestamps and amounts are sampled from small pools, so that duplicates, ties, cycles and the
boundary values of time windows and amount ranges all occur many times in a few hundred rows.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import accumulate
from pathlib import Path

from flowtrace.model.pattern_log import BEGIN_MARKER, END_MARKER, TYPOLOGIES
from tests.support.tables import Record, as_line, make_payment, write_inputs

_START = datetime(2025, 1, 24)
_ACCOUNTS = [
    *((bank, f"N{number}") for bank in (1, 7, 12, 100, -3) for number in range(5)),
    *(
        (1, "23"),
        (12, "3"),
        (7, "n0"),
        (7, ""),
        (1, "a/b c"),
        (1, "Ü"),
        (1, "～"),
        (1, "\U0001f600"),
    ),
]
_PADDING = (" ", "\t", " ", "  ", "　")
_AMOUNTS = (100.0, 90.0, 89.999999, 95.5, 81.0, 111.111111, 0.3, 0.27, 12_345_678.9)
_EDGE_CASE_AMOUNTS = (0.0, -0.0, -5.0, 1e-06, 4e9, math.nan, math.inf, -math.inf)
_INVALID_TIMESTAMPS = (
    "n/a",
    "",
    "2025/02/30 10:00",
    "2025/01/25 24:00",
    "2025/01/25 10:00:30",
    "2025-01-25 10:00",
)
_EXTREME_TIMESTAMPS = (
    "0025/01/15 10:00",
    "1582/10/10 00:00",
    "1969/12/31 23:59",
    "9999/12/31 23:59",
)
_INVALID_BANK_IDS = ("x7", "7.0", "1 2", "9223372036854775808", "٧", "\x017")
_EDGE_CASE_HEADERS = (
    "",
    " - CYCLE",
    " - CYCLE:",
    " -: only details",
    " FAN-OUT: x",
    ' - fan-in : a-b: "c", d',
    ": no dash",
)
_DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (0, 1.5, 600, 7200, 86_400, 86_400.001, 300_000, -0.5, -90_000)
]


class _MessyDataGenerator:
    def __init__(self, seed: int, faulty: bool) -> None:
        self.random = random.Random(seed)
        self.faulty = faulty
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def padded(self, text: str) -> str:
        prefix, suffix = (
            self.pick(_PADDING) if self.chance(0.06) else "" for _ in range(2)
        )
        return prefix + text + suffix

    def with_nulls(self, row: Record, null_rate: float = 0.02) -> Record:
        return {
            name: None if self.chance(null_rate) else value
            for name, value in row.items()
        }

    def moment(self, days: int) -> datetime:
        hours = self.random.randrange(0, 24 * days, 6) + self.pick((0, 0, 0, 1, 2))
        return _START + timedelta(hours=hours, minutes=self.pick((0, 0, 0, 1, -1)))

    def account(self) -> tuple[str, str]:
        bank, account_number = (
            _ACCOUNTS[0] if self.chance(0.15) else self.pick(_ACCOUNTS)
        )
        bank_id = self.pick((f"{bank}", f"{bank}", f"{bank:04d}", f"{bank:+d}"))
        if self.chance(0.03):
            bank_id = self.pick(_INVALID_BANK_IDS + ("",)) if self.faulty else ""
        return self.padded(bank_id), self.padded(account_number)

    def ledger_row(self, time: datetime) -> Record:
        short_timestamp = (
            f"{time.year}/{time.month}/{time.day} {time.hour}:{time.minute}"
        )
        timestamp_text = self.padded(
            short_timestamp if self.chance(0.1) else f"{time:%Y/%m/%d %H:%M}"
        )
        (from_bank, sender), (to_bank, receiver) = self.account(), self.account()
        row = make_payment(
            sender,
            receiver,
            self.pick(_EDGE_CASE_AMOUNTS if self.chance(0.1) else _AMOUNTS),
            timestamp_text=(
                self.pick(_INVALID_TIMESTAMPS + _EXTREME_TIMESTAMPS)
                if self.chance(0.1)
                else timestamp_text
            ),
            from_bank=from_bank,
            to_bank=to_bank,
            payment_format=self.pick(("Wire", "Card", "wire ")),
            is_laundering=self.pick((0,) * 8 + (1, 2)),
        )
        if self.chance(0.25):
            row["amount_received"] = self.pick(_AMOUNTS + (-1.0,))
            row[self.pick(("receiving_currency", "payment_currency"))] = self.pick(
                ("Ducat", "crown", "")
            )
        return self.with_nulls(row)

    def variant(self, row: Record) -> Record:
        """Return a duplicate of the row that is identical, has a conflicting value, or differs in formatting."""
        overrides = (
            {},
            {"is_laundering": self.pick((0, 1, None))},
            {"amount_received": self.pick((1.0, None, math.nan))},
            {"payment_format": None},
            {"account": f" {row['account'] or ''}"},
        )
        return row | self.pick(overrides)

    def ledgers(self) -> tuple[list[Record], list[Record]]:
        rows = [self.ledger_row(self.moment(days=21)) for _ in range(600)]
        rows += [self.variant(self.pick(rows)) for _ in range(150)]
        concat_key_collisions = [
            make_payment("23", from_bank="1"),
            make_payment("3", from_bank="12"),
        ]
        rows += concat_key_collisions + [dict.fromkeys(rows[0])] * 3
        self.random.shuffle(rows)
        return rows[:450], rows[450:]

    def master_row(self) -> Record:
        bank_id, account_number = self.account()
        row = {
            "bank_name": self.pick(("First", 'The "Other", Ltd', "")),
            "bank_id": bank_id,
            "account_number": (
                f"idle{self.random.randrange(9)}"
                if self.chance(0.2)
                else account_number
            ),
            "entity_id": f"{self.pick('EEe')}{self.random.randrange(25)}",
            "entity_name": self.pick(
                ("Acme", "acme", " 商会 ", "Back\\slash, Inc", "x" * 1200)
            ),
        }
        return self.with_nulls(row, 0.05)

    def master(self) -> list[Record]:
        rows = [self.master_row() for _ in range(30)]
        return rows + rows[:3] + [dict.fromkeys(rows[0])]

    def with_line_numbers(self, lines: list[str]) -> list[tuple[int, str]]:
        """Assign increasing line numbers with gaps, some large, and return the rows in random order."""
        rows = list(
            zip(
                accumulate(self.pick((1, 1, 2, 9000)) for _ in lines),
                lines,
                strict=True,
            )
        )
        return self.random.sample(rows, len(rows))

    def log(
        self, ledger: list[Record], other_ledger: list[Record]
    ) -> list[tuple[int, str]]:
        candidates = (
            [row for row in ledger if row["is_laundering"] == 1][:20]
            + ledger[:25]
            + other_ledger[:8]
        )
        entries = [
            _sanitise_log_amounts(row)
            for row in candidates
            + [self.ledger_row(self.moment(days=21)) for _ in range(5)]
        ]
        lines = [f"# blocks open with {BEGIN_MARKER}", as_line(entries[0]), END_MARKER]
        for _ in range(16):
            header = (
                self.pick(_EDGE_CASE_HEADERS)
                if self.chance(0.4)
                else f" - {self.pick(TYPOLOGIES)}:  tip"
            )
            lines.append(BEGIN_MARKER + header)
            for _ in range(self.pick((0, 1, 2, 4, 12))):
                entry = self.pick(entries)
                lines.append(
                    as_line(
                        entry | {"amount_received": " 1e2 "}
                        if self.chance(0.1)
                        else entry
                    )
                )
                if self.faulty and self.chance(0.15):
                    lines.append(
                        self.pick(
                            (
                                "a,b",
                                as_line(entry) + ",",
                                as_line(entry | {"amount_paid": "NaN"}),
                            )
                        )
                    )
            lines += self.pick(
                (
                    [END_MARKER],
                    [f"{END_MARKER} - X", " "],
                    [],
                    [END_MARKER, "stray", END_MARKER],
                )
            )
        lines += [f"{BEGIN_MARKER} - SINGLE: never closed", as_line(entries[1])]
        return self.with_line_numbers(
            [self.padded(line) + self.pick(("", "", "\r")) for line in lines]
        )

    def record(self, row: Record) -> str:
        def format_csv_field(value: object) -> str:
            text = "" if value is None else str(value)
            should_quote = "," in text or '"' in text or self.chance(0.05)
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        line = ",".join(map(format_csv_field, row.values()))
        return (
            self.pick((line[:9], line + ",", '"' + line, line + ' "', " "))
            if self.chance(0.1)
            else line
        )

    def deliveries(self, ledger: list[Record]) -> tuple[list[tuple], list[tuple]]:
        prefixes = [
            f"{risk_type}-Small_{file_type}"
            for risk_type in ("HI", "LI")
            for file_type in ("Trans", "accounts")
        ]
        file_names = [
            f"{prefix}_{month}.csv" for month in (1, 2) for prefix in prefixes
        ]
        file_names += [
            file_names[0],
            file_names[1],
            "HI-Large_Trans.csv",
            "hi-small_trans.csv",
            "Small notes",
            "LI-Small_Trans_0.csv",
        ]
        payments = ledger[:15] + [
            self.ledger_row(self.moment(days=60)) for _ in range(40)
        ]
        payments += [make_payment(timestamp_text=time) for time in _EXTREME_TIMESTAMPS]
        deliveries, delivery_lines = [], []
        for delivery_id, file_name in enumerate(file_names):
            deliveries.append(
                (
                    delivery_id,
                    file_name,
                    _START + timedelta(days=self.random.randrange(4)),
                )
            )
            rows = (
                (
                    self.master_row()
                    if "accounts" in file_name
                    else self.variant(self.pick(payments))
                )
                for _ in range(30)
            )
            file_lines = (
                []
                if file_name == file_names[-1]
                else [self.pick(("Time,Bank", "")), *map(self.record, rows)]
            )
            delivery_lines += [
                (delivery_id, *line) for line in self.with_line_numbers(file_lines)
            ]
        return deliveries, delivery_lines

    def feed(self, flagged_rows: list[Record]) -> list[Record]:
        event_times = [self.moment(days=5) for _ in range(350)]
        events = [
            (
                time,
                self.ledger_row(time)
                | {"risk_type": self.pick(("HI", "LI", None, "hi"))},
            )
            for time in event_times
        ]
        events += [
            (time, self.variant(row))
            for time, row in self.random.choices(events, k=150)
        ]
        events += [
            (_START, row | {"risk_type": risk_type})
            for row in flagged_rows
            for risk_type in ("HI", "LI")
        ]
        self.random.shuffle(events)
        return [
            row
            | {
                "message_id": message_id,
                "arrived_at": time
                + self.pick(_DELAYS if self.chance(0.5) else _DELAYS[:5]),
            }
            for message_id, (time, row) in enumerate(events)
        ]

    def leads(self) -> list[tuple]:
        rows = [
            (
                self.random.randrange(8),
                *self.account(),
                self.pick((None, self.moment(21))),
            )
            for _ in range(20)
        ]
        return rows + rows[:2] + [(8, "7", "in no ledger", None), (9, None, None, None)]

    def notes(self) -> list[tuple]:
        typologies = ("CYCLE", "cycle", "SINGLE", " SINGLE", "", None)
        texts = ("old", "new", "", None)
        edit_times = (None, _START, _START + timedelta(days=1))
        return [
            (edit_id, self.pick(typologies), self.pick(texts), self.pick(edit_times))
            for edit_id in range(20)
        ]


def _sanitise_log_amounts(row: Record) -> Record:
    """Replace NaN and infinite amounts with None, as they are not valid in a log line."""
    return {
        name: None if isinstance(v, float) and not math.isfinite(v) else v
        for name, v in row.items()
    }


def write_messy_tables(folder: Path, seed: int, faulty: bool) -> str:
    """Write all input tables. ``faulty`` adds invalid bank IDs and malformed log lines."""
    generator = _MessyDataGenerator(seed, faulty)
    hi_trans, li_trans = generator.ledgers()
    deliveries, delivery_lines = generator.deliveries(hi_trans)
    return write_inputs(
        folder,
        hi_trans=hi_trans,
        li_trans=li_trans,
        hi_accounts=generator.master(),
        li_accounts=generator.master(),
        hi_pattern_log=generator.log(hi_trans, li_trans),
        li_pattern_log=generator.log(li_trans, hi_trans),
        deliveries=deliveries,
        delivery_lines=delivery_lines,
        trans_feed=generator.feed(
            [row for row in hi_trans if row["is_laundering"] == 1]
        ),
        case_leads=generator.leads(),
        typology_notes=generator.notes(),
    )
