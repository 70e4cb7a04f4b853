"""Small edge-case datasets with many ties, hot keys, boundary values and corrupted text.

All data is synthetic, and the corruption is intentional.
"""

import math
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tests.rows import (
    HEADER,
    at,
    csv_line,
    make_raw_event,
    make_stored_event,
    make_log_line,
    make_log_rows,
)

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = ["a", "A", "a ", " a", " ", "#a", "é", "～", "\U0001f600"]
EDGE_CASE_TEXT = [
    "",
    " padded ",
    'say "hi"',
    "a,b",
    "back\\",
    '\\"',
    '"',
    "null",
    "Café",
    "x" * 40_000,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "pending",
    "1743380177",
    "2025",
    "12:00:00",
    "2025-04-01T12:00",
    "2025-04-01Z",
    "2025-02-30T00:00:00Z",
    "2025-04-01T24:00:00",
    "2025-04-01T12:00:60",
    "2025-04-01T12:00:00+0200",
    "2025-04-01t12:00:00",
    "2025-04-01T12:00:00\t",
    "2025-04-01T12:00:00.",
    "2025-4-1",
    "2025-04-01",
    " 2025-04-01 11:59:59 ",
    "2025-03-09 02:30:00",
    "2025-04-01T11:00:00.9999999Z",
    "2025-04-01T17:30:00+05:30",
    "2025-04-01T04:00:00.5-07:00",
    "1969-12-31T23:59:59.5Z",
    "1500-01-01T00:00:00Z",
]
EDGE_CASE_EVENT_TYPES = [
    None,
    "",
    "VIEW",
    "Purchase",
    " view\t",
    "pur chase",
    "view ",
    "vi\x0bew",
    "refund",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    ".",
    "1.2.3",
    "tbd",
    "４５",
    "$1,000.00",
    "-4.50",
    "4.50-",
    "2e2",
    "1E-2",
    "4,50",
    "4,5",
    "1,000",
    "1.005",
    "2.675",
    ".5",
    "5.",
    "0",
    "99999999.994",
    "99999999.995",
    "9999999999.995",
    "9" * 400,
    "NaN",
]
PRICES = [Decimal("5.00"), Decimal("4.50"), Decimal("0.00")]


def make_datasets() -> dict[str, list[dict]]:
    """Generate the rows of all six datasets, keyed by dataset name."""
    rng = random.Random(7)
    stored_events = _make_stored_events(rng)
    return {
        "raw_events": _make_raw_events(rng, stored_events),
        "landing_files": _make_landing_files(rng),
        "stored_events": stored_events,
        "rejected_events": _make_rejected_events(rng),
        "batch_log": _make_batch_log(rng),
        "products": [
            {
                "product_id": i,
                "product_name": "Lamp",
                "category": category,
                "price": PRICES[0],
            }
            for i, category in enumerate(["Home"] * 7 + ["home", "(unknown)", "Toys"])
        ],
    }


def make_skewed_datasets() -> dict[str, list[dict]]:
    """Generate a skewed variant of :func:`make_datasets`.

    One user has a third of the events, and there are two large groups of near-duplicates.
    """
    datasets = make_datasets()
    stored_events = datasets["stored_events"]
    stored_events += [
        row
        | {
            "event_id": f"{row['event_id']}+{i}",
            "event_time": row["event_time"] + offset,
        }
        for row in stored_events
        if row["user_id"] == 0
        for i, offset in enumerate(
            timedelta(hours=hours) for hours in (0, 0.5, 11, 30, 168)
        )
    ]
    for event_type, template_type in (("view", "purchase"), ("purchase", "view")):
        template = next(
            row
            for row in stored_events
            if row["event_type"] == template_type and row["user_id"]
        )
        stored_events += [
            template | {"event_id": f"{event_type}{i}", "event_type": event_type}
            for i in range(1200)
        ]
    return datasets


def _maybe_edge_case(
    rng: random.Random, edge_cases: list, default, probability: float = 0.12
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_raw_event(rng: random.Random, landed_at: datetime) -> dict:
    quantity = _maybe_edge_case(rng, [None, 0, -1, 200], rng.choice([1, 1, 2]))
    price = _maybe_edge_case(
        rng, EDGE_CASE_AMOUNTS, rng.choice(["5.00", "12.50", "99999999"]), 0.25
    )
    total = (
        f"{float(price) * (quantity or 1):.2f}"
        if price and price not in EDGE_CASE_AMOUNTS
        else price
    )
    event_time = landed_at - timedelta(
        minutes=rng.choice([0, 0, 1, 5, 10, 15, 25, 70, 2000, -3])
    )
    event_id = rng.choice(["hot", *[f"e{rng.randrange(1500)}"] * 2])
    return make_raw_event(
        _maybe_edge_case(rng, [None, "", *EDGE_CASE_IDS], event_id),
        landed_at=landed_at,
        event_time=_maybe_edge_case(rng, EDGE_CASE_TIMESTAMPS, event_time.isoformat()),
        user_id=_maybe_edge_case(
            rng, [None, -1, 2**63 - 1], rng.choice([0, rng.randrange(150)])
        ),
        session_id=_maybe_edge_case(rng, [None, "", "unknown"], "s"),
        event_type=_maybe_edge_case(
            rng, EDGE_CASE_EVENT_TYPES, rng.choice(["view", "purchase"])
        ),
        product_id=_maybe_edge_case(rng, [None, 99, 99], rng.randrange(3)),
        product_name=_maybe_edge_case(rng, [None, *EDGE_CASE_TEXT], "Lamp"),
        category=_maybe_edge_case(rng, [None, "", "home", "Home "], "Home"),
        price=price,
        quantity=quantity,
        total_amount=_maybe_edge_case(
            rng, [*EDGE_CASE_AMOUNTS, "12.51", "5.01"], total
        ),
    )


def _random_landing_time(rng: random.Random) -> datetime:
    return at(
        5 * rng.randrange(-14, 14), microseconds=rng.choice([0, 0, 1, -1, 9_999_999])
    )


def _make_raw_events(rng: random.Random, stored_events: list[dict]) -> list[dict]:
    rows = [_random_raw_event(rng, _random_landing_time(rng)) for _ in range(1500)]
    for event in stored_events[:40]:
        raw_amounts = {name: str(event[name]) for name in ("price", "total_amount")}
        landed_at = event["ingest_time"] + timedelta(
            microseconds=rng.choice([-1, 0, 1])
        )
        duplicate = (
            event
            | raw_amounts
            | {"event_time": event["event_time"].isoformat(), "landed_at": landed_at}
        )
        rows.append(
            make_raw_event(
                **duplicate | {"user_id": rng.choice([event["user_id"], 77])}
            )
        )
    rng.shuffle(rows)
    for i, row in enumerate(rows):
        row["row_id"] = (i - 5) * 1000
        row["file_name"] = rng.choice(
            ["a/1.csv", "a/2.csv", "A/1.csv", "loose.csv", "/x", "b/c/d"]
        )
    return rows


def _make_landing_files(rng: random.Random) -> list[dict]:
    def make_lines(count: int, quote_all: bool = False) -> list[str]:
        return [csv_line(_random_raw_event(rng, at()), quote_all) for _ in range(count)]

    duplicate_lines = make_lines(5)
    integer_edge_cases = [
        csv_line(
            make_raw_event(f"n{i}", user_id=value, quantity=value, event_type="view")
        )
        for i, value in enumerate(
            ["2.0", " 6", "6 ", "+7", "-0", "007", "1e3", "４", 2**31, 2**63]
        )
    ]
    bodies = {
        "run/events_20250401_120000_2.csv": "\r\n".join([HEADER, *make_lines(150), ""]),
        "run/events_20250401_120001_002.csv": "\n".join(
            ["", " \t", "\x0b", HEADER, "", *make_lines(60), " "]
        ),
        "run/events_20250401_120002_3.csv": "\r".join(
            ["﻿" + HEADER, *make_lines(60, True)]
        ),
        "run/events_20250401_120003_7.csv": "\n".join(
            [*make_lines(40), HEADER, *integer_edge_cases]
        ),
        "run/events_20250401_120004_5.tmp": "\n".join([HEADER, *duplicate_lines]),
        "run/events_20250401_120005_999999999.csv": "",
        "run/events_20250401_120006_1234567890.csv": HEADER,
        "other/events_20250401_120000_0.csv": "\n".join([HEADER, *duplicate_lines]),
        "other/events_20250401_120000_60000.csv": "\r\n\r\n".join(
            ["", "any header", *duplicate_lines, ""]
        ),
        "other/events_20250401_120000_60001.csv": "\n".join(
            [HEADER, *reversed(duplicate_lines)]
        ),
        "a/b/events_20250401_120000_4.csv": "\n".join([HEADER, *duplicate_lines]),
        "other/events_20250401_120000_0.tmp": HEADER[:20],
        "swapped.csv": "\n".join(
            [HEADER.replace("price,quantity", "Quantity, price"), *duplicate_lines]
        ),
        "wider.csv": "\n".join([f"{HEADER},coupon", *duplicate_lines]),
        "narrower.csv": HEADER.removesuffix(",total_amount"),
        "loud.CSV": "\n".join([HEADER, *make_lines(3)]),
        "_hidden/.csv": "\n".join(
            [HEADER, "short,row", ",", '""', csv_line(make_raw_event()) + ",x,y"]
        ),
        "../k=v: 100% [é]*+~@.csv": "\n".join([HEADER, *make_lines(20)]),
        "long " * 90 + ".csv": "\n".join([HEADER, *make_lines(20)]),
    }
    landing_times = [at(), at(microseconds=1), at(5), at(10)]
    return [
        {"file_name": name, "landed_at": rng.choice(landing_times), "body": body}
        for name, body in bodies.items()
    ]


def _make_stored_events(rng: random.Random) -> list[dict]:
    day_starts = [
        datetime(2025, 3, day, tzinfo=timezone.utc) for day in (9, 16, 17, 23, 24)
    ]
    day_starts.append(datetime(1970, 1, 1, tzinfo=timezone.utc))
    rows = []
    for event_id in ["", "line\nbreak", *EDGE_CASE_IDS, *(f"e{i}" for i in range(900))]:
        user_id = rng.choice([0, rng.randrange(-2, 60), rng.randrange(-2, 60)])
        event_time = rng.choice(day_starts) + timedelta(
            minutes=30 * rng.randrange(-6, 14),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )
        latency = rng.choice(
            [0, -1e-6, 0.2, 1.048576, 600, 600.000001, rng.uniform(-60, 4000)]
        )
        pair_session_id = (
            f"pair{user_id - rng.randrange(2) if user_id % 20 else user_id}"
        )
        uses_group_session = user_id > 46
        edge_case_rate = 0.3 if uses_group_session else 0.02
        rows.append(
            make_stored_event(
                event_id,
                event_time=event_time,
                user_id=user_id,
                session_id=_maybe_edge_case(
                    rng,
                    ["unknown", "crowd" if uses_group_session else ""],
                    pair_session_id,
                    edge_case_rate,
                ),
                event_type=_maybe_edge_case(
                    rng,
                    ["refund", "VIEW", "view "],
                    rng.choice(["view", "view", "purchase"]),
                ),
                product_id=rng.choice([0, rng.randrange(14), rng.randrange(14)]),
                product_name=_maybe_edge_case(
                    rng, [*EDGE_CASE_TEXT, "a\r\nb", "\n"], "Lamp", 0.05
                ),
                category=_maybe_edge_case(rng, ["", "home", "Home ", "Toys"], "Home"),
                price=_maybe_edge_case(
                    rng,
                    [Decimal("-99999999.99"), Decimal("99999999.99")],
                    rng.choice(PRICES),
                ),
                quantity=rng.choice([1, 1, 0, 2**31 - 1]),
                total_amount=rng.choice(
                    [*PRICES, Decimal("-5.00"), Decimal("9999999999.99")]
                ),
                ingest_time=event_time + timedelta(seconds=latency),
            )
        )
    return rows


def _make_rejected_events(rng: random.Random) -> list[dict]:
    amounts = [
        None,
        None,
        5.0,
        5.0,
        5.0,
        1.005,
        -1.0,
        math.inf,
        -math.inf,
        math.nan,
        1e8,
    ]
    rows = [
        make_stored_event(
            _maybe_edge_case(
                rng, [None, "", *EDGE_CASE_IDS], f"e{rng.randrange(880, 960)}"
            ),
            event_time=_maybe_edge_case(rng, [None], at(rng.randrange(2))),
            user_id=_maybe_edge_case(rng, [None], rng.randrange(5)),
            session_id=rng.choice([None, *EDGE_CASE_IDS]),
            event_type=rng.choice(
                [None, "VIEW", "view", "Purchase", "purchase", "vİew", " view"]
            ),
            product_id=rng.choice([None, 1, 1, 2, 99]),
            price=rng.choice(amounts),
            quantity=rng.choice([1, 1, 1, 2, 0]),
            total_amount=rng.choice(amounts),
            ingest_time=at(days=-rng.choice([0, 8, 9])),
            dq_error=_maybe_edge_case(
                rng, ["BAD_PRICE", "", "rare"], "bad_price", 0.05
            ),
        )
        for _ in range(400)
    ]
    return rows + rows[:30] + [rows[0]] * 200


def _make_batch_log(rng: random.Random) -> list[dict]:
    valid_line = make_log_line()
    edge_cases = [
        "",
        " ",
        "null",
        "{}",
        valid_line[:-1],
        valid_line + " x",
        valid_line + valid_line,
        f"{valid_line},{valid_line}",
        f"[{valid_line}]",
        f" {valid_line}\t",
        valid_line.replace('"', "'"),
        valid_line.replace("rows", "Rows"),
        make_log_line(rows="200"),
        make_log_line(rows=2.0),
        make_log_line(batch_id=2**63),
        make_log_line(seconds="1.0"),
        make_log_line(seconds=None),
        make_log_line(seconds=3),
        make_log_line(rows_per_sec="NaN"),
        make_log_line(rows_per_sec={"rows": 1}),
        make_log_line(avg_event_latency_sec=[1]),
        make_log_line(extra={"batch_id": "x"}),
        make_log_line(timestamp_utc="2025-04-01T12:00:00"),
        make_log_line(timestamp_utc="2025-04-01"),
        make_log_line(timestamp_utc=1743508800),
        make_log_line(timestamp_utc="2025-02-30T00:00:00Z"),
        make_log_line(timestamp_utc="2025-03-09T23:30:00.1234567-07:00"),
    ]
    durations = [0, 1.1, 9.999, 10, 10.001, 13, 25.5]
    high_volume_lines = [
        _maybe_edge_case(
            rng,
            edge_cases,
            make_log_line(rng.randrange(4), rng.randrange(50), rng.choice(durations)),
        )
        for _ in range(300)
    ]
    logs = {
        "busy": high_volume_lines,
        "odd": edge_cases,
        "damaged": ["", "{"],
        "never catches up": [make_log_line(i, 5, 11) for i in range(4)] + [""],
        "two lines": [make_log_line(0, 1, 1), make_log_line(1, 2, 2)],
        "constant": [make_log_line(i, i % 3, 0.1) for i in range(10)],
        "straight": [make_log_line(i, i * 100, 0.1 + i * 7.3) for i in range(9)],
    }
    rows = [row for name, lines in logs.items() for row in make_log_rows(lines, name)]
    return [row | {"line_no": row["line_no"] * 7001} for row in rows]
