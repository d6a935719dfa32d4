"""Edge-case test tables with nulls, duplicates, ties, skewed keys, extreme values and malformed text.

All data is synthetic, and the malformed values are intentional.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from roadledger.schema import DAYLIGHT_COLUMNS, COLUMN_TO_HEADER, MEASURES
from tests.builders import FULL_HEADER, SHORT_HEADER

TIME_FORMATS = (
    *["%Y-%m-%d %H:%M:%S"] * 6,
    "%Y-%m-%d",
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%d %H:%M:%S.999999999",
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%d %H:%M:%S-05:30",
    " %Y-%m-%d %H:%M:%S  ",
    "%Y-%m-%d %H:%M",
)
BAD_TIMES = (
    None,
    "",
    "soon",
    "2021",
    "08:30:00",
    "03/04/2021 08:30",
    "2021-02-30 08:00:00",
    "2021-03-04 25:00:00",
)
STATES = (*["AA"] * 8, " aa ", "BB", "bb", "BB\t", "", "  ", "a/b=c", None)
CITIES = (
    *["Springfield"] * 30,
    *(
        "Springfeld",
        "Springfields",
        "Spríngfield",
        "springfield ",
        "Straße",
        "STRASSE",
        "O'Fallon",
        "\xa0Aton",
    ),
    *(
        'Aton, "North"',
        "Two\nLines",
        "Back\\slash\\",
        "\U0001f697ville",
        "Ａton",
        "",
        " ",
        None,
    ),
)
WEATHER_CONDITIONS = (
    *["Clear"] * 10,
    "clear ",
    "Rain",
    "Snow",
    "",
    None,
    None,
    *(f"Sky {i}" for i in range(15)),
)
BAD_READINGS = (None, None, math.nan, math.inf, -math.inf, -0.0, -99.0, 5000.0)
# Includes locations near the antimeridian, a pole and the (0, 0) placeholder. Invalid coordinates follow.
COORDINATES = (
    (40.0, -90.0),
    (40.0, -90.0),
    (10.0, 179.999),
    (10.0, -179.999),
    (89.999, 45.0),
    (0.0, 0.0),
)
BAD_COORDINATES = ((0.0, 0.0), (40.0, -999.0), (None, -90.0), (math.nan, math.nan))

HEADERS = (
    FULL_HEADER,
    SHORT_HEADER,
    "City,State,Start_Time,Severity,Case_No,Junction,Remarks,Day,Temperature(F)",
    "ID,Severity,Start_Time,End_Time,state,City,City,,Weather_Condition",
)
MALFORMED_LINES = (
    *(
        "",
        "   ",
        "\t",
        ",",
        "#not a comment",
        "R-1,2",
        '"R-2","3","2021-03-04","","AA","Aton",""',
    ),
    *(
        "R-3,high,2021-03-04,,AA,Aton,",
        "R-4,2147483648,2021-03-04,,AA,Aton,",
        "R-5,+03,2021-03-04,,AA,Aton,",
    ),
    *(
        "R-6, 2,2021-03-04,,AA,Aton,",
        "R-7,2.0,2021-03-04,,AA,Aton,",
        'R-8,2,2021-03-04,,AA,"Open, quote',
    ),
    "R-9,2,2021-03-04,,AA,Aton,,,1e2, 50 ,.5,1d,NaN,0x10,Day,Day,Day",
    "R-10,2,2021-03-04,,AA,Aton" + ",surplus" * 30,
)
# Each entry is (delivery, is_primary, header_line).
FILES = (
    ("plain", True, FULL_HEADER),
    ("plain", False, SHORT_HEADER),
    ("zero bytes", True, None),
    ("zero bytes", False, None),
    ("zero bytes", False, HEADERS[2]),
    ("zero bytes", False, HEADERS[3]),
    ("zero bytes", False, HEADERS[2]),
    ("../no primary*", False, SHORT_HEADER),
    ("Plain", True, SHORT_HEADER),
    ("Plain", True, FULL_HEADER),
    ("", True, None),
)


def _generate_time_string(rng: random.Random, timestamp: datetime) -> str | None:
    return (
        rng.choice(BAD_TIMES)
        if rng.random() < 0.1
        else timestamp.strftime(rng.choice(TIME_FORMATS))
    )


def _generate_datetime(rng: random.Random) -> datetime:
    """Return a random timestamp in 10-minute steps to produce ties. About half fall on the same three nights."""
    days = rng.choice([364, 730, 800]) if rng.random() < 0.5 else rng.randrange(1100)
    return datetime(2020, 1, 1, 21) + timedelta(
        days=days, minutes=10 * rng.randrange(60)
    )


def _generate_report(rng: random.Random, start: datetime) -> dict:
    lat, lng = (
        centre + rng.randint(-6, 6) / 1000 for centre in rng.choice(COORDINATES)
    )
    if rng.random() < 0.1:
        lat, lng = rng.choice(BAD_COORDINATES)
    return {
        "id": "R-hot" if rng.random() < 1 / 3 else f"R-{rng.randrange(900)}",
        "severity": rng.choice([1, 2, 2, 2, 2, 3, 3, 4, 0, 99, None]),
        "start_time": _generate_time_string(rng, start),
        "end_time": _generate_time_string(
            rng,
            start + timedelta(minutes=rng.choice([-10, 0, 10, 30, 45, 90, 200_000])),
        ),
        "state": rng.choice(STATES),
        "city": rng.choice(CITIES),
        "county": rng.choice(["Lake", "lake ", "Hill", "", None]),
        "weather_condition": rng.choice(WEATHER_CONDITIONS),
        **{
            name: (
                rng.choice(BAD_READINGS)
                if rng.random() < 0.2
                else rng.randrange(800) / 8
            )
            for name in MEASURES
        },
        "pressure_in": rng.choice([None, math.nan]),
        "visibility_mi": rng.choice([10.0, None]),
        **{
            name: rng.choice(["Day", "Night", "Night", " night", "Dusk", "", None])
            for name in DAYLIGHT_COLUMNS
        },
        "start_lat": lat,
        "start_lng": lng,
        "distance_mi": rng.choice([0.1, 2.5, None]),
        "lanes_blocked": rng.choice([0, 1, 4, None]),
        "traffic_volume": rng.choice([0, 5000, 2**40, None]),
        "junction": rng.choice([True, False, None]),
        "street": rng.choice(
            ["Trunk 1", "trunk 1 ", "", None, *(f"Street {i}" for i in range(14))]
        ),
        "zipcode": rng.choice(["00123", None]),
        "description": rng.choice(
            ['Said "stop", then left.', "One\r\ntwo\rthree", "x" * 20_000, None]
        ),
    }


def _generate_message(rng: random.Random, feed_id: int) -> dict:
    start = _generate_datetime(rng)
    delay = timedelta(
        minutes=rng.choice([-500_000, 0, 10, 10, 60, 24 * 60, 24 * 60 + 1, 500_000])
    )
    change_type = rng.choice(
        [*["new"] * 8, "correct", "correct", "withdraw", "NEW", "Withdraw"]
    )
    payload = _generate_report(rng, start)
    envelope = {
        "feed_id": feed_id,
        "reported_at": start + delay,
        "change_type": change_type,
    }
    return envelope | ({"id": payload["id"]} if change_type == "withdraw" else payload)


def _generate_csv_line(rng: random.Random, header: str) -> str:
    fields = {
        COLUMN_TO_HEADER.get(name): value
        for name, value in _generate_report(rng, _generate_datetime(rng)).items()
    }
    fields |= {
        "Case_No": rng.randrange(2**40),
        "Junction": rng.choice(["True", "false"]),
        "Day": "2021-03-04",
    }
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        fields.get(name) for name in header.split(",")
    )
    return buffer.getvalue().replace("\n", " ")


def _add_duplicates(rng: random.Random, rows: list) -> list:
    with_duplicates = [
        *rows,
        *rng.sample(rows, len(rows) // 10),
        *[rows[0]] * (len(rows) // 10),
    ]
    return rng.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for each table, keyed by table name."""
    rng = random.Random(7)
    files = [
        {
            "file_id": file_id,
            "delivery": delivery,
            "is_primary": primary,
            "file_name": "a.csv",
            "header_line": header,
        }
        for file_id, (delivery, primary, header) in enumerate(
            [*FILES, ("header only", True, FULL_HEADER)], start=-1
        )
    ]
    lines = [(99, "a line of a file that is not listed")]
    for file in files[:-1]:
        data_lines = _add_duplicates(
            rng,
            [
                _generate_csv_line(rng, file["header_line"] or FULL_HEADER)
                for _ in range(30)
            ],
        )
        bad_lines = MALFORMED_LINES if file["file_id"] != 3 else ()
        lines += [
            (file["file_id"], text)
            for text in [
                *data_lines,
                *bad_lines,
                *([SHORT_HEADER] if bad_lines else []),
            ]
        ]
    return {
        "accidents": _add_duplicates(
            rng, [_generate_report(rng, _generate_datetime(rng)) for _ in range(900)]
        ),
        "accident_feed": _add_duplicates(
            rng, [_generate_message(rng, feed_id) for feed_id in range(500)]
        ),
        "csv_files": files,
        "csv_lines": [
            {"line_id": 3 * i, "file_id": file_id, "line_text": text}
            for i, (file_id, text) in enumerate(rng.sample(lines, len(lines)))
        ],
        "allowed_values": [
            {"column_name": column, "allowed_value": value}
            for column, value in [
                ("state", "AA"),
                ("state", "bb"),
                ("time_period", "NIGHT"),
                ("county", "CLEAR"),
            ]
        ],
    }
