"""A small synthetic dataset that fills every table with edge cases.

The malformed JSON, CSV lines and payloads are invented for the tests.
"""

import random
from functools import cache

from tests.builders import (
    INF,
    NAN,
    continents,
    make_csv_lines,
    make_map_rows,
    message,
    report,
    make_request,
    make_response,
    row,
    ts,
)

SUBDIVISION_KEYS = [
    ("XA", "01", None),
    ("XA", "01", ""),
    ("XA", "02", "NA"),
    ("XA", None, None),
    ("XA", "", "02"),
    ("NA", "NA", None),
    ("NA", "01", None),
    ("XB", "01", None),
    ("XB", "bad", None),
    ("XC", "01", None),
    ("ZZ", "01", None),
    ("XA ", "01", None),
    ("", None, None),
    (None, "01", None),
]
CITIES = [
    None,
    "",
    "None",
    "unknown",
    "unknown",
    "Unknown",
    "unknown (01)",
    "Aville",
    " aville ",
    "B\u00e9gin",
    "Be\u0301gin",
    'Old "Town", \\N\r\nHarbour',
    "\uff41",
    "\U0001d400",
]
REGION_MAP = [
    ("XA", "01", None, "9"),
    ("XA", "01", None, "009"),
    ("XA", "02", "NA", " 9.0"),
    ("XA", "02", "NA", "10"),
    ("XA", None, None, "5000000001"),
    ("XA", None, "02", "11"),
    ("NA", "NA", None, "10"),
    ("NA", "01", None, "100"),
    ("XB", "01", None, "9007199254740993"),
    ("XB", "bad", None, "9.5"),
    ("ZZ", "01", None, "12"),
    ("XD", "01", None, "13"),
    ("XE", "01", None, "tbd"),
    (None, "01", None, "100"),
    ("XD", "02", None, None),
]
NEXT_MAP_LINES = [
    "raw_id,region_name,geo_subdivision2,country,geo_subdivision1",
    '9,"North, ""Upper""",,XA,01',
    '"10","",NA,"XA","02"',
    "10,Desert,,NA,NA",
    " 14 ,Far\\,,XC,01",
    "12.0,,,ZZ,01",
    "13,,,XD,01",
    "13,,,XD,01",
    "tbd,,,XB,01",
    "",
    "# checked",
    "15,one,too,many,XA,03",
    '16,"open,,XA,04',
]


def telemetry(rng):
    locations = [
        (key, city) for key in SUBDIVISION_KEYS for city in rng.sample(CITIES, 3)
    ]
    locations += [(SUBDIVISION_KEYS[0], city) for city in CITIES]
    hours = [hour for hour in range(-24, 384) if hour not in range(120, 146)] + [
        30.5,
        360.25,
    ]
    rows = [row(None, key=key) for key in SUBDIVISION_KEYS[-3:]]
    for hour in hours:
        is_outage = rng.random() < 0.08
        skipped_keys = rng.sample(SUBDIVISION_KEYS, 3) + (
            SUBDIVISION_KEYS[4:10] if hour % 100 > 40 else []
        )
        for key, city in locations:
            if key in skipped_keys or rng.random() < 0.5:
                continue
            for _ in range(rng.choice([1, 1, 1, 2])):
                timeout, unreachable = (
                    _rate(rng, is_outage and key[1] == "01") for _ in range(2)
                )
                delay = rng.choice(
                    [-1, 0, 1, 1, 1, 1, 1.5 + 1e-7, 30, 48, 48.0001, 200]
                )
                extra_fields = {
                    "loaded": hour + delay,
                    "avg_dns_ms": rng.choice([None, 12.5, NAN]),
                }
                record = row(hour, city, timeout, unreachable, key=key, **extra_fields)
                rows += [record] * rng.choice([1, 1, 1, 2])
    return rng.sample(rows, len(rows))


def _rate(rng, is_outage):
    if rng.random() < 0.08:
        return rng.choice([None, None, NAN, NAN, INF, -INF, 0.25, 0.25, -0.125, 1.25])
    return (rng.randrange(64) + (800 if is_outage else 0)) / 1024


def random_requests(rng):
    def random_timestamp():
        typical_timestamps = [ts(rng.randrange(400)) for _ in range(4)]
        return rng.choice([None, None, 0, 10**15, *typical_timestamps])

    return [
        make_request(
            run_id,
            rng.randrange(-48, 420) + rng.choice([0, 0.3 + 1e-7]),
            starttime=random_timestamp(),
            endtime=random_timestamp(),
            country_code=rng.choice(
                [None, None, None, "", "XA", "NA", "xa", "XC", "XE", "ZZ"]
            ),
            debug=rng.choice([None, None, None, "", "n"]),
            savedata=rng.choice([None, None, None, "", "y"]),
            channel=rng.choice(["live", "live", "test"]),
        )
        for run_id in range(80)
    ]


def random_messages(rng):
    locations = [
        "EU.country.XA",
        "nan.country.XA",
        "EU.region.9",
        "EU.region.09",
        "EU.city.1",
    ]
    locations += [".country.XB", "EU.region.", "EU.region.9.0"]
    metrics = [
        "city_count",
        "city_count",
        "proportion_timeout",
        "proportion_unreachable",
        "other",
    ]
    payloads = [
        None,
        "",
        "k 1",
        "k  1 2",
        "k 1 2\n",
        "k\tk 1 2",
        "k 1.5 2",
        f"k {10**18} 2",
    ]
    payloads += ["k -007 -5", f"k {10**18 - 1} {10**17}", f"k {1 - 10**18} {10**17}"]
    for _ in range(600):
        prefix = rng.choice(["net_tlm", "net_tlm", "old"])
        key = f"{prefix}.{rng.choice(locations)}.{rng.choice(metrics)}"
        payloads.append(
            f"{key} {rng.choice([0, 0, 7, 8])} {ts(rng.choice([-48, 0, 1, 2]))}"
        )
    topics = ["series.live", "series.live", "series.test"]
    return [
        message(message_id, payload, rng.randrange(3), rng.choice(topics))
        for message_id, payload in enumerate(payloads)
    ]


@cache
def tables(seed=1):
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "telemetry": telemetry(rng),
        "region_map": make_map_rows(*REGION_MAP),
        "region_map_csv": make_csv_lines(*NEXT_MAP_LINES)[::-1],
        "continents": continents(XA="EU", NA="AF", XD="NA", XF="OC"),
        "entity_responses": [
            make_response("XA", "ZZ", number=1, hour=0),
            make_response("NA", number=2, hour=300),
            make_response(
                "XA", "XA", None, "NA", "XB", "XC", "XG", "XA ", "", number=3, hour=200
            ),
            make_response(number=4, hour=210),
            make_response(number=5, hour=220, body='{"data": [{"code": "ZZ"}, {"co'),
            make_response("ZZ", number=6, hour=230, status=500),
        ],
        "run_requests": random_requests(rng),
        "topic_messages": random_messages(rng),
        "outage_reports": [
            report(1, "XA", None, 24, 30),
            report(2, "XA", None, 24, 30),
            report(3, "XA", "01", 29 + 1e-7, 30.5),
            report(4, "XA", "", -9000, 9000),
            report(5, "NA", "NA", 200, 260),
            report(6, "NA", None, 12, 10),
            report(7, "XB", None, 10, None),
            report(8, None, None, 0, 400),
            report(9, "XD", None, 0, 400),
        ],
    }
