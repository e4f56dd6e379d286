"""Small synthetic versions of every input table, covering the edge cases each table allows.

Payloads are deliberately corrupted. Timestamps cross midnight and New York's daylight saving time gap on
2025-03-09, and stations lie on both sides of the antimeridian.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import build_lake_row

INT_MAX = 2**31 - 1
# The last two IDs sort as listed by code point, but in reverse order by UTF-16 code unit.
STATIONS = ["HUB", "A", "a", "A ", "", "B", "C", "D", "E", "～", "\U0001f6b2"]
VALID_COORDINATES = [
    ("-16.5", "179.998"),
    ("-16.5", "-179.999"),
    ("-16.503", "-179.997"),
    ("-16.51", "179.99"),
    ("0", "0.29"),
]
INVALID_COORDINATES = [
    (None, None),
    ("", ""),
    ("0.0", "-0"),
    ("179.9", "-16.5"),
    ("1e1", "5"),
    ("+1", "2"),
    ("1.", "2"),
    ("1\n", "2"),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"[]",
    b"null",
    b"7",
    b'{"STT_ID": "A',
    b'{"a": 1} x',
    b"{'a': 1}",
    b'{"a": "\xeb\x8c"}',
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-03-09T02:10:00",
    "2025-03-09 24:00:00",
    "2025-3-9 2:10:00",
    5,
]
EDGE_CASE_COUNTS = [
    None,
    "",
    " 4 ",
    "+3",
    "-2",
    "007",
    3.9,
    "4.0",
    True,
    "n/a",
    INT_MAX,
    -INT_MAX,
    INT_MAX + 1,
    "4\n",
    [1],
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "station_messages": _generate_station_messages(rng),
        "rent_history": _generate_rent_history(rng),
        "prior_hourly_stats": _generate_prior_stats(rng),
        "saved_state": [
            (station, count, datetime(2025, 3, 8, 23, minute))
            for station, count, minute in [
                ("A", 3, 50),
                ("A", 9, 40),
                ("B", None, 50),
                ("gone", 1, 45),
                ("HUB", 2, 50),
            ]
        ],
        "holiday_calendar": [
            ("20250304", "Kite Day"),
            ("20250304", None),
            ("20250308", "Moss Day"),
            ("soon", "Any Day"),
        ],
        "forecast_requests": _generate_requests(rng),
        "person_messages": _generate_person_messages(rng),
        **_generate_exports(rng),
        "csv_uploads": _uploads(),
    }


def _build_log_from_arrivals(rng, arrivals):
    offsets = [0, 99_990, 5]
    log = []
    for arrival_time, key, value in sorted(arrivals, key=lambda message: message[0]):
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 30 + [2, 250_000])
        log.append((key, value, "feed", partition, offsets[partition], arrival_time))
    rng.shuffle(log)
    return log


def _generate_station_messages(rng):
    arrivals = []
    poll_time = datetime(2025, 3, 8, 23, 45)
    for step in [300, 15, 600, 300] * 7 + [
        601,
        15,
        601,
        600,
        15,
        86_700,
        15,
        400,
        400,
        400,
        15,
    ]:
        poll_time += timedelta(seconds=step)
        missing_ids = rng.random() < 0.12
        poll_delay = rng.choice([0] * 12 + [700])
        for station in rng.choices(STATIONS, k=9) + ["HUB"] * 4:
            event_time = str(
                poll_time
                + timedelta(seconds=rng.choice([0, 0, 1, 7]) if station == "HUB" else 0)
            )
            coordinates = rng.choice(
                INVALID_COORDINATES
                if rng.random() < 0.1
                else VALID_COORDINATES[:1] * 9 + VALID_COORDINATES
            )
            key = {
                "STT_ID": None if missing_ids else station,
                "CRT_DTTM": rng.choice([event_time] * 150 + INVALID_TIMESTAMPS),
            }
            value = {
                "STT_NM": rng.choice(["Pier"] * 12 + ['Pier "2"\n', None, 12]),
                "TOT_RACK_CNT": rng.choice([10] * 9 + ["10", 0, "many"]),
                "TOT_PRK_CNT": rng.choice(list(range(6)) * 8 + [12] + EDGE_CASE_COUNTS),
                "STT_LTTD": coordinates[0],
                "STT_LGTD": coordinates[1],
                **rng.choice(
                    [{}] * 9
                    + [{"stt_nm": "lower"}, {"NOTE": {"TOT_PRK_CNT": 99}}, {"": 1e100}]
                ),
            }
            payloads = [
                rng.choice([json.dumps(part).encode()] * 200 + MALFORMED_PAYLOADS)
                for part in (key, value)
            ]
            delay = (
                poll_delay
                + rng.choice([1] * 20 + [-0.0015, 2.5, 20, 900])
                + (3 if station == "HUB" else 0)
            )
            arrivals.append(
                (poll_time + timedelta(milliseconds=round(delay * 1000)), *payloads)
            )
    return _build_log_from_arrivals(rng, arrivals)


def _generate_rent_history(rng):
    rows = []
    for station_index, station in enumerate(STATIONS):
        count = 2
        for day in rng.sample(range(16), 14):
            event_time = datetime(2025, 2, 21, 23, 20) + timedelta(days=day)
            for step in rng.choices(
                [1, 15, 299, 300, 600, 600, 601, 3_000],
                k=30 if station == "HUB" else 12,
            ):
                event_time += timedelta(seconds=step)
                delta = (
                    0
                    if station == "E" and day < 12
                    else rng.choice([0, 0, 0, 1, -1, -2, 2, -9, 8])
                )
                count = min(12, max(-1, count + delta))
                for _ in range(rng.choice([1] * 8 + [2, 3])):
                    reported_count = rng.choice(
                        [count] * 20 + [None] + ([] if station == "E" else [count + 1])
                    )
                    true_coordinates = VALID_COORDINATES[
                        station_index % len(VALID_COORDINATES)
                    ]
                    coordinates = rng.choice(
                        INVALID_COORDINATES
                        if station == "D" or rng.random() < 0.1
                        else [true_coordinates]
                    )
                    name = (
                        None
                        if station == "C"
                        else rng.choice(["Pier", "Pier", "pier\n", None])
                    )
                    rows.append(
                        build_lake_row(
                            station,
                            event_time,
                            reported_count,
                            max(-delta, 0),
                            max(delta, 0),
                            name,
                            coordinates,
                        )
                    )
    extremes = [(INT_MAX, 0, INT_MAX), (-INT_MAX - 1, INT_MAX, 0), (None, 0, 0)]
    rows += [
        build_lake_row("wild", datetime(2025, 3, 8, 23, 5 * step), *counts)
        for step, counts in enumerate(extremes)
    ]
    rows += [
        build_lake_row("uncounted", datetime(2025, 3, day, 2, 30), None)
        for day in (8, 9)
    ]
    return rows + rows[::40]


def _generate_prior_stats(rng):
    return [
        (
            station,
            f"{hour:02d}",
            day_type,
            rng.choice([-7, 0, 9, 10, 35, 60]),
            rng.choice([0, 10, 10, 10]),
        )
        for station in [*STATIONS, "gone"]
        for hour in (0, 1, 2, 3, 8, 23)
        for day_type in ("WEEKDAY", "HOLIDAY_OR_WEEKEND")
        if rng.random() < 0.75
    ]


def _generate_requests(rng):
    coordinates = [
        (-16.5, 180.0),
        (-16.502, -179.9985),
        (-16.506, 179.995),
        (0.0, 0.291),
        (50.0, 8.0),
    ] * 3
    coordinates += [
        (None, 5.0),
        (0.0, 0.0),
        (float("nan"), 1.0),
        (179.9, -16.5),
        (90.0, 0.0),
    ]
    rows = []
    for request_id in range(200):
        target_time = datetime(2025, 3, 8, 23, 45) + timedelta(
            days=rng.choice([0, 0, 0, 1, 5]), minutes=5 * rng.randrange(50)
        )
        target_time = rng.choice(
            [target_time] * 8
            + [
                target_time - timedelta(microseconds=1),
                target_time + timedelta(microseconds=1),
                None,
            ]
        )
        request_time = datetime(2025, 3, 8) + timedelta(minutes=rng.randrange(5_000))
        rows.append(
            (
                request_id,
                request_time,
                rng.choice([*STATIONS, "HUB", "HUB", None, "nowhere"]),
                target_time,
                *rng.choice(coordinates),
            )
        )
    return rows


def _generate_person_messages(rng):
    addresses = [{"country": "Mossland", "city": "Kite"}] * 4 + [
        {"country": "", "city": 7},
        {"City": "Kite"},
        {"city": None},
    ]
    addresses += [None, '{"country": "Quoted"}', [{"country": "Listed"}]]
    arrivals = []
    for index in range(120):
        profile = {
            "name": rng.choice(["Zoë\tQ", None, False]),
            "address": rng.choice(addresses),
            "age": rng.choice([30, 41, *EDGE_CASE_COUNTS]),
        }
        value = rng.choice(
            [json.dumps(profile, ensure_ascii=False).encode()] * 40 + MALFORMED_PAYLOADS
        )
        arrivals.append(
            (
                datetime(2025, 3, 9, 2, index // 3),
                rng.choice([None, b"", b"member\n1", b"\xff"]),
                value,
            )
        )
    return _build_log_from_arrivals(rng, arrivals)


def _generate_exports(rng):
    company_ids = [None, *range(12)]
    timestamps = [
        None,
        datetime(2024, 5, 1),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 2, 30, 0, 1),
    ]
    it_industry = "IT Services and IT Consulting"
    industries = [
        it_industry,
        it_industry,
        it_industry + " ",
        it_industry.lower(),
        'Rope, "Twine"\r\nand \\ more',
        "",
        None,
    ]
    skill_codes = ["AA", "AA", "aa", " AA", "BB", "CC", "DD", "EE", "", "N\nL", None]
    return {
        "employee_counts": [
            (
                rng.choice(company_ids),
                rng.choice([None, 0, 5, 8, 21, -3]),
                rng.choice([None, 1, 2]),
                rng.choice(timestamps),
            )
            for _ in range(80)
        ],
        "company_industries": [
            (rng.choice([*company_ids, 99]), rng.choice(industries)) for _ in range(60)
        ],
        "job_skills": [
            (rng.choice([None, *range(25)]), rng.choice(skill_codes))
            for _ in range(150)
        ]
        + [(None, "ZZ")],
        "skills": [
            ("AA", "Rowing"),
            ("AA", "Rowing"),
            ("BB", "rowing"),
            ("BB", "～"),
            ("CC", "\U0001f6b2"),
            ("DD", "Rowing"),
        ]
        + [
            ("EE", None),
            (None, "Nothing"),
            ("", ""),
            ("N\nL", " two\nlines "),
            ("ZZ", "Unasked"),
            ("YY", "Unused"),
        ],
    }


def _uploads():
    files_by_dataset = {
        "employee_counts": [
            "",
            "header only",
            "h\r\n1,50,2,2025-06-01 00:00:00\r\n\r\n2,1,1,2020-01-01 00:00:00\r\n77,,,",
            'h\n"3","+9","-1","2025-03-09 02:30:00"\n4,1\n5,1,1,2025-06-01 00:00:00,x\n,1,1,\n \n',
            'h\n6,"1,200", 2,2025-02-30 00:00:00\n9223372036854775808,1.0,x,yesterday\n78,1,1,\n78,1,1,\n',
        ],
        "company_industries": [
            'h\n1,"a, ""b""\r\n\nc"\r\n2, padded \n3,""\n"",x\nx,y\n4\n5,a,b\n6,""""\n7,back\\slash'
        ],
        "job_skills": [
            "h\n1,AA\n1,AA\n,AA\nx,BB\n2,\n",
            "",
            'h\r\n"3","N\nL"\r\n4,YY\r\n5,BB,more\r\n6,EE',
        ],
    }
    uploads = [
        (dataset, content)
        for dataset, contents in files_by_dataset.items()
        for content in contents
    ]
    return [(file_id, *upload) for file_id, upload in enumerate(uploads)]
