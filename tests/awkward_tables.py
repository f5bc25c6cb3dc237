"""Small input tables covering all known edge cases.

All data is synthetic, including the deliberately corrupted files and payloads.
"""

import datetime as dt
import math
import random

from tests.support import (
    bar_rows,
    csv_body,
    day,
    append_input_file,
    event_row,
    parse_timestamp,
    random_walk,
    trade_row,
    update_row,
    upload_row,
    weekdays,
)

LAST_DAY = "2024-09-30"
SIMILAR_SYMBOLS = ["0700", "700", "abc", "ABC", "ABC.SA"]
EDGE_CASE_SYMBOLS = [
    "",
    " pad ",
    "a,b",
    'q"x',
    "A/B",
    "%41",
    "Ç+ =^&",
    *SIMILAR_SYMBOLS,
]
HEADER = "Price,Close,High,Low,Open,Volume\nTicker,ODD,ODD,ODD,ODD,ODD\nDate,,,,,\n"


def write_edge_case_tables(folder):
    builders = {
        "price_bars": _price_bars,
        "bar_updates": _bar_updates,
        "trades": _trades,
        "extract_requests": _extract_requests,
        "landing_files": _landing_files,
        "arrival_events": _arrival_events,
    }
    for name, build in builders.items():
        rows = build()
        random.Random(name).shuffle(rows)
        append_input_file(folder, name, rows[::2])
        append_input_file(folder, name, rows[1::2])


def _replace_values(values, **replacements):
    result = list(values)
    for index_key, value in replacements.items():
        result[int(index_key.removeprefix("at"))] = value
    return result


def _price_bars():
    closes = {
        "RAMP": [100 + i for i in range(160)],
        "FALL": [300 - i for i in range(90)],
        "FLAT": [31.239999771118164] * 120,
        "ONE": [5.0],
        "TWO": [5.0, 6.0],
        "SHORT45": random_walk(45, 1),
        "SHORT46": random_walk(46, 2),
        "NOPRICE": [None] * 40,
        "LATE": [None] * 35 + random_walk(110, 3),
        "DOUBLING": [2.0**i for i in range(20)],
        "LONGGAP": random_walk(200, 4) + [None] * 2100 + random_walk(150, 5),
        "HALTED": random_walk(120, 6) + [40.0] * 2300,
        "LONG": random_walk(2700, 7),
        "HOLES": [
            None if i % 53 in (7, 8, 20) else c
            for i, c in enumerate(random_walk(1200, 8))
        ],
        "DIRTY": _replace_values(
            random_walk(400, 9), at50=math.nan, at100=math.inf, at150=0.0, at151=0.0
        ),
        "SIGNS": _replace_values(
            random_walk(200, 10), at60=-3.0, at61=-4.0, at90=0.0, at91=-1.0
        ),
        "SPIKY": _replace_values(
            random_walk(300, 11), at80=500.0, at140=5.0, at141=500.0, at299=900.0
        ),
        "TWIN1": random_walk(130, 12),
        "TWIN2": random_walk(130, 12),
        "ENDSNULL": random_walk(100, 13) + [None],
        **{
            symbol: random_walk(70, 20 + i)
            for i, symbol in enumerate(EDGE_CASE_SYMBOLS)
        },
    }
    rng = random.Random(0)
    rows = []
    for symbol, values in closes.items():
        volumes = [rng.randrange(1, 5_000_000_000) for _ in values]
        rows += bar_rows(symbol, values, volumes, end=LAST_DAY)
    idle_volumes = _replace_values(
        range(100, 300), at50=0, at70=0, at71=0, at90=None, at91=None, at120=0, at121=-5
    )
    rows += bar_rows("IDLE", random_walk(200, 40), idle_volumes, end=LAST_DAY)
    rows += bar_rows("MOSTLYIDLE", random_walk(90, 41), [0, 7, 9] * 30, end=LAST_DAY)
    rows += bar_rows("^INDEX", random_walk(120, 42), [0] * 120, end=LAST_DAY)
    rows += bar_rows("DELISTED", random_walk(150, 43), end="2013-06-28")
    rows += bar_rows("AHEAD", random_walk(100, 44), end="2024-10-08")
    for i, (symbol, date, _, _, low, close, volume) in enumerate(
        bar_rows("LOOSE", random_walk(150, 45), end=LAST_DAY)
    ):
        if i % 17:
            open_price = None if i % 23 == 0 else rng.uniform(1, 99)
            rows.append((symbol, date, open_price, 99.0, low, close, volume))
    return rows


def _bar_updates():
    history_dates = weekdays(2700, end=LAST_DAY)
    updates = [
        ("LONG", history_dates[5], 77.0, "2024-10-02T09:00"),
        ("LONG", history_dates[-12], 61.0, "2024-10-02T21:10:00"),
        ("LONG", history_dates[-12], None, "2024-10-03T21:10:00.000001"),
        ("LONG", history_dates[-12], 62.0, "2024-10-05T12:00"),
        ("LONG", history_dates[-3], 63.0, "2024-10-07T12:00"),
        ("LONG", history_dates[-3], 64.0, "2024-10-07T12:00"),
        ("LONG", day("2024-09-28"), 65.0, "2024-10-08T12:00"),
        ("LONGGAP", history_dates[-160], 9.0, "2024-10-03T10:00"),
        ("ENDSNULL", history_dates[-1], 48.0, "2024-10-04T10:00"),
        ("NOPRICE", history_dates[-20], 3.0, "2024-10-04T10:00"),
        ("RAMP", history_dates[-40], math.nan, "2024-10-02T10:00"),
        ("FLAT", history_dates[-60], 30.0, "2024-10-03T10:00"),
        ("ONE", day("2020-01-02"), 4.0, "2024-10-03T10:00"),
        ("TWO", day("2024-12-24"), 4.0, "2024-10-03T10:00"),
        *(
            ("FALL", history_dates[-offset], None, "2024-10-07T10:00")
            for offset in (10, 35, 60, 85)
        ),
    ]
    for symbol in ("LONG", "HALTED", "ENDSNULL", "NEW", "AHEAD", ""):
        for date, close in zip(
            weekdays(6, "2024-10-01"), random_walk(6, 50), strict=True
        ):
            updates.append(
                (symbol, date, None if date.day == 2 else close, f"{date}T22:00")
            )
    rows = [update_row(i, *update, volume=700 + i) for i, update in enumerate(updates)]
    return rows + rows[::5]


def _trades():
    rng = random.Random(1)
    rows = []
    for symbol, count in {
        "LONG": 3000,
        "abc": 400,
        "NOHISTORY": 300,
        "NOPRICE": 5,
    }.items():
        for price in random_walk(count, count):
            offset = dt.timedelta(
                days=rng.randrange(6), seconds=60 * rng.randrange(1440)
            )
            trade_id = rng.randrange(-(2**62), 2**62)
            rows.append(
                trade_row(
                    trade_id, symbol, parse_timestamp("2024-09-27") + offset, price
                )
            )
    invalid = [
        (None, 1),
        (math.nan, 1),
        (math.inf, 1),
        (0.0, 1),
        (5.0, 0),
        (5.0, -1),
        (5.0, None),
    ]
    rows += [
        trade_row(i, "abc", "2024-10-09T13:00", *values)
        for i, values in enumerate(invalid)
    ]
    rows.append(trade_row(99, "abc", "2024-10-02T23:59:59.999999", 900.0))
    return rows + rows[::40]


def _extract_requests():
    requests = [
        (symbol, "2024-10-01T21:10")
        for symbol in [*EDGE_CASE_SYMBOLS, "DIRTY", "IDLE", "LATE"]
    ]
    requests += [
        (symbol, "2024-09-30T21:10")
        for symbol in ("LONG", "DELISTED", "nope", None, "ONE")
    ]
    requests += [("LONG", "2024-09-30T23:59:59"), ("LONG", "2024-03-01T00:00")]
    requests.append(("raw_landing.csv.SA.SA", "2024-10-01T21:10"))
    rows = [
        (i, symbol, parse_timestamp(requested_at))
        for i, (symbol, requested_at) in enumerate(requests)
    ]
    return rows + rows[:3]


def _landing_files():
    closes = random_walk(90, 60)
    header, ticker, _, *lines = csv_body("BBB", closes).splitlines()
    uploads = [
        ("landing/28-06-2024/raw_AAA.csv", csv_body("AAA.SA", closes[:80])),
        ("landing/01-07-2024/raw_AAA.csv", csv_body("AAA.SA", [7.0] * 40)),
        (
            "landing/01-07-2024/raw_AAA.csv",
            csv_body("AAA.SA", closes[2:85], start="2024-01-03"),
        ),
        (
            "landing/02-07-2024/raw_AAA.csv",
            csv_body("AAA.SA", _replace_values(closes, at10=None, at11=1.0)),
        ),
        (
            "landing/02-07-2024/again/raw_AAA.csv",
            csv_body("AAA.SA", _replace_values(closes, at10=None)),
        ),
        ("landing/03-07-2024/raw_AAA.csv", csv_body("AAA.SA", [])),
        ("landing/04-07-2024/raw_AAA.csv", csv_body("AAA.SA", closes)),
        ("landing/04-07-2024/raw_AAA.csv", "<html>Too many requests</html>"),
        ("landing/31-02-2024/raw_AAA.csv", csv_body("AAA.SA", closes[:40])),
        ("landing/2024-07-05/raw_AAA.csv", csv_body("AAA.SA", closes[:40])),
        ("landing/raw_AAA.csv", csv_body("AAA.SA", closes[:40])),
        (
            "landing/01-07-2024/raw_Ç+ B.csv",
            "\r\n\r\n".join([*reversed(lines), ticker, header]),
        ),
        ("landing/01-07-2024/raw_SHRUNK.csv", csv_body("SHRUNK", closes)),
        ("landing/01-07-2024/raw_SHRUNK.csv", csv_body("SHRUNK", closes[:1])),
        ("landing/01-07-2024/raw_FLAT.csv", csv_body("FLAT", [3.0] * 50)),
        ("landing/01-07-2024/raw_X.CSV", csv_body("X", closes)),
        ("Landing/01-07-2024/raw_X.csv", csv_body("X", closes)),
        ("trusted/01-07-2024/clean_X.parquet", csv_body("X", closes)),
    ]
    bodies = [
        None,
        "",
        "\n\n",
        HEADER + HEADER,
        HEADER.replace(",Volume", ""),
        HEADER.replace("Volume", "Volume,Close"),
        HEADER.replace("Ticker,ODD", "Ticker,"),
        "Price,Close,High,Low,Open,Volume\nTicker\n",
        HEADER + "2024-01-02,1,2,3,4,5,6\n",
        HEADER + "2024-01-02,1,2,3,4,5,\n2024-01-03,1,2,3,4,5\n",
        HEADER + "2024-01-02,1,2,3,4,5\n2024-01-02,x,2,3,4,5\n2024-01-03,1,2,3,4,5\n",
        HEADER + "2024-02-30,1\n2024-1-2,1\n,1\n 2024-01-05,1\n2024-01-06 00:00,1\n \n",
        HEADER
        + "2024-01-02,NaN\n2024-01-03, 1\n2024-01-04,1d\n2024-01-05,.\n2024-01-08,1,,,,1e\n",
        HEADER + "2024-01-02,1,2,3,4,5\r",
        HEADER
        + "2024-01-02\n2024-01-03,1e2,n/a,Infinity,0x10,1.9e3\n2024-01-04,+.5,1e999,-0,2.,-7.9\n"
        + "2024-01-05,1e999,,,,9223372036854775807\n2024-01-08,1,,,,9223372036854775808\n"
        + "2024-01-09,1,,,,1e30\n2024-01-10,1,,,,.9\n2024-01-11,1,,,,9007199254740993.0",
        "Price,Volume,Adj Close,Open,Low,High,Close\nTicker,ODD2\n2024-01-02,10.0,x,1,2,3,4\n",
    ]
    uploads += [
        (f"landing/01-07-2024/raw_ODD{i}.csv", body) for i, body in enumerate(bodies)
    ]
    return [upload_row(i, key, body) for i, (key, body) in enumerate(uploads)]


def _arrival_events():
    keys = sorted({key for _, key, _, _ in _landing_files()})
    rows = [event_row(i, *keys[i : i + 3]) for i in range(0, len(keys) - 6, 2)]
    rows += [
        event_row(
            100, "landing/09-07-2024/raw_GONE.csv", "landing/01-07-2024/raw_Ç+ B.csv"
        ),
        event_row(101, keys[3], name="ObjectRemoved:Delete"),
        event_row(102, keys[3], bucket="other"),
        event_row(103),
    ]
    _, sent_at, valid_payload = event_row(104, "landing/01-07-2024/raw_STRAY.csv")
    payloads = [
        valid_payload.replace("STRAY", "100%+%2541%zz%4"),
        f" \n{valid_payload}\n",
        None,
        "",
        valid_payload[:-1],
        valid_payload + "}",
        valid_payload + valid_payload,
        f"[{valid_payload}]",
        valid_payload.replace('"', "'"),
        '{"Event": "s3:TestEvent"}',
        '{"Records": {"eventName": "ObjectCreated:Put"}}',
        valid_payload.replace(
            "[", '[null, 3, {}, {"eventName": "ObjectCreated:Put", "s3": "text"}, '
        ),
    ]
    rows += [(200 + i, sent_at, payload) for i, payload in enumerate(payloads)]
    return rows + rows[::4]
