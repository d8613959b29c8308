"""Small edge-case tables with as much skew and dirty data as the schemas allow.

All data is synthetic, including the malformed payloads and files. In the large tables, one hot key
accounts for about a third of the rows, most of which share a single timestamp.
"""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from loadloom.functions.times import DAY, HOUR, MINUTE, SECOND, WEEK
from loadloom.schemas import TABLE_SCHEMAS
from loadloom.sources.chunks import CHUNK_KEYS
from tests.support import arrow_table, utc

NOW = utc("2025-04-09 10:20")
STORED_UNTIL = utc("2025-04-09 08:00")
BASE_URL = "https://energy.example"


def write_edge_case_tables(folder: Path, *, empty: bool = False) -> None:
    """Write every table to ``folder`` as Parquet, with no rows if ``empty`` is set."""
    builders = {
        "meters": _meters,
        "minute_readings": _minute_readings,
        "hourly_readings": _hourly_readings,
        "live_polls": _live_polls,
        "weather_readings": _weather_readings,
        "minute_files": _minute_files,
        "api_responses": _api_responses,
        "unit_listings": _unit_listings,
        "catalog_files": _catalog_files,
        "unit_energy": _unit_energy,
    }
    for name, build in builders.items():
        random = Random(name)
        rows = [] if empty else build(random)
        random.shuffle(rows)
        pq.write_table(
            arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )


def _maybe_corrupt(random: Random, value: float) -> float | None:
    return random.choices([value, None, math.nan, -value, value * 9], [96, 1, 1, 1, 1])[
        0
    ]


def _generate_load(random: Random, ts: datetime) -> float | None:
    return _maybe_corrupt(
        random, 500 + 300 * math.sin(ts.hour / 2) + random.uniform(0, 90)
    )


def _generate_timestamps(end: datetime, step: timedelta, count: int) -> list[datetime]:
    return [end - i * step for i in range(count)]


def _generate_edge_case_points(
    random: Random, step: timedelta, num_duplicates: int
) -> list[tuple]:
    """Generate skewed, sparse, constant, all-null, null-timestamp, single-point and very old series."""
    duplicate_ts = STORED_UNTIL - 30 * HOUR
    return [
        *[
            ("hot", ts, _generate_load(random, ts))
            for ts in _generate_timestamps(STORED_UNTIL, step, 400)
        ],
        *[("hot", duplicate_ts, 612.5)] * num_duplicates,
        *[
            ("hot", duplicate_ts, _generate_load(random, duplicate_ts))
            for _ in range(num_duplicates)
        ],
        *[
            ("sparse", ts, _generate_load(random, ts))
            for ts in _generate_timestamps(STORED_UNTIL, 427 * MINUTE, 90)
        ],
        *[
            ("HOT", ts, _generate_load(random, ts))
            for ts in _generate_timestamps(STORED_UNTIL, 90 * MINUTE, 80)
        ],
        *[
            ("flat", ts, 0.25)
            for ts in _generate_timestamps(STORED_UNTIL, step, 5 * DAY // step)
        ],
        *[("blank", ts, None) for ts in _generate_timestamps(STORED_UNTIL, step, 80)],
        *[
            ("old", ts, _generate_load(random, ts))
            for ts in _generate_timestamps(utc("1970-01-01 00:20"), step, 99)
        ],
        ("single", STORED_UNTIL - SECOND, 0.0),
        ("timeless", None, -3.0),
        ("hot", None, math.nan),
    ]


def _meters(_: Random) -> list[dict]:
    stations = {
        "hot": "WX4100",
        "steady": "B",
        "sparse": "silent",
        "flat": "B",
        "old": None,
    }
    start_times = [NOW - 2 * WEEK, NOW - 16 * DAY, NOW, NOW + DAY, None]
    return [
        {"meter_id": meter, "station_id": station, "collect_from": start}
        for (meter, station), start in zip(stations.items(), start_times)
    ]


def _minute_readings(random: Random) -> list[dict]:
    timestamps = _generate_timestamps(STORED_UNTIL - 0.25 * SECOND, MINUTE, 11 * 1440)
    steady_timestamps = [ts for ts in timestamps if (ts.day, ts.hour) != (3, 5)]
    points = [
        *_generate_edge_case_points(random, MINUTE, 6000),
        *[("steady", ts, _generate_load(random, ts)) for ts in steady_timestamps],
        *[
            ("hot", ts, _generate_load(random, ts))
            for ts in _generate_timestamps(utc("2025-03-29 00:00"), HOUR, 26)
        ],
    ]
    return [
        {
            "meter_id": meter,
            "timestamp_utc": ts,
            "active_power_w": power,
            "reactive_power_var": _maybe_corrupt(random, random.choice([0.0, 40.0])),
            "phase3_voltage_v": _maybe_corrupt(random, 231.0),
        }
        for meter, ts, power in points
    ]


def _hourly_readings(random: Random) -> list[dict]:
    steady_timestamps = [
        ts
        for ts in _generate_timestamps(STORED_UNTIL - HOUR, HOUR, 500)
        if ts.day != 30 or ts.hour > 2
    ]
    points = _generate_edge_case_points(random, HOUR, 300) + [
        ("steady", ts, _generate_load(random, ts)) for ts in steady_timestamps
    ]
    return [
        {
            "meter_id": meter,
            "start_time": ts,
            "energy_import": load,
            "energy_export": _maybe_corrupt(random, 2.0),
            "start_measure_import": _maybe_corrupt(random, 7000.0),
            "end_measure_import": 9000.0,
        }
        for meter, ts, load in points
    ]


def _live_polls(random: Random) -> list[dict]:
    polls = []
    for poll_id in range(900):
        polled_at = STORED_UNTIL + random.randrange(141) * MINUTE
        lag_minutes = random.choices([0, 1, 20, -4, None], [60, 30, 4, 2, 4])[0]
        polls.append(
            {
                "poll_id": poll_id,
                "polled_at": polled_at,
                "meter_id": random.choice(
                    ["hot", "hot", "steady", "sparse", "HOT", "new"]
                ),
                "reading_time": (
                    None if lag_minutes is None else polled_at - lag_minutes * MINUTE
                ),
                "a": _generate_load(random, polled_at),
                "i1": _maybe_corrupt(random, 1500.0),
            }
        )
    empty_poll = {"poll_id": 900, "polled_at": NOW, "meter_id": "silent"}
    return [*polls, empty_poll, *polls[::9], *[polls[0]] * 400]


def _weather_readings(random: Random) -> list[dict]:
    observation_keys = [
        *[
            ("WX4100", ts)
            for ts in _generate_timestamps(STORED_UNTIL, 20 * MINUTE, 1500)
            if ts.day != 4
        ],
        *[("WX4100", STORED_UNTIL - 31 * HOUR)] * 900,
        *[("B", ts) for ts in _generate_timestamps(STORED_UNTIL - 2 * DAY, HOUR, 400)],
        ("silent", None),
    ]
    return [
        {
            "observation_id": observation_id,
            "station_id": station,
            "observed_at": ts,
            "air_temperature": _maybe_corrupt(random, random.uniform(0, 9)),
        }
        for observation_id, (station, ts) in enumerate(observation_keys)
    ]


def _minute_files(_: Random) -> list[dict]:
    texts = [
        "",
        "time;a;meter_id\n",
        "a;extra;time\r\n1e3;x;2025-03-03 10:00:00.5\r\n\r\n412,5;;2025-02-30T00:00:00Z\r\n7",
        'time;a;u3;meter_id\n2025-03-03;NaN;-.5;"m\n2025;12f;;\n;;;;\n;;;\n'
        + "n/a;1;2; m\n" * 50,
    ]
    return [
        {"file_id": i, "file_name": f"{i}.csv", "file_text": t}
        for i, t in enumerate(texts)
    ]


def _api_responses(random: Random) -> list[dict]:
    def generate_record() -> dict:
        ts = STORED_UNTIL + random.randrange(-130, 3) * HOUR
        raw_time = random.choice(
            [
                f"{ts:%FT%T}Z",
                f"{ts:%F %T}.000",
                f"{ts:%FT%T}+02:00",
                f"{ts:%F}",
                "n/a",
                None,
            ]
        )
        raw_value = random.choice(
            [random.uniform(-9, 900), 7, None, "n/a", "12", True, {"v": [1]}]
        )
        return {
            **dict.fromkeys(
                ["startTime", "endTime", "time", "referenceTime", "Start"], raw_time
            ),
            **dict.fromkeys(["import", "a", "Value"], raw_value),
            **dict.fromkeys(["export", "u3"], random.randrange(5)),
            "observations": random.choice(
                [[{"value": raw_value}, {"value": 1}], [], None, "none"]
            ),
            "note": 'på "nytt" ]',
        }

    responses = []
    requests = [
        ("hourly", "hot", NOW - WEEK, NOW),
        ("hourly", "steady", NOW - 2 * DAY, NOW),
        ("minute", "hot", STORED_UNTIL, STORED_UNTIL + HOUR),
        ("weather", "WX4100", NOW - WEEK, NOW),
        ("unit_energy", f"{BASE_URL}/s/hourly", NOW - WEEK, NOW),
    ]
    for request in requests:
        template = '{"data": %s}' if request[0] == "weather" else "%s"
        valid = [
            template % json.dumps([generate_record() for _ in range(40)], indent=n)
            for n in (None, 0, 2)
        ]
        invalid = [
            valid[0][:-9],
            valid[0] + "]",
            valid[0] * 2,
            '{"error": "busy"}',
            "null",
            "",
            None,
        ]
        edge_cases = [template % "[]", template % '[1, null, "text", [{"a": 1}]]']
        outcomes = [
            *[(200, payload) for payload in valid + invalid + edge_cases],
            (500, valid[0]),
            (None, None),
        ]
        responses += [
            (*request, NOW + random.randrange(2) * MINUTE, *outcome)
            for outcome in outcomes
        ]
    responses.append(("minute", "flat", STORED_UNTIL + 2 * HOUR, NOW, NOW, 503, "[]"))
    columns = [*CHUNK_KEYS, "fetched_at", "http_status", "payload"]
    return [
        {"response_id": i, **dict(zip(columns, row))} for i, row in enumerate(responses)
    ]


def _unit_listings(random: Random) -> list[dict]:
    def generate_datasource() -> dict | None:
        dates = ["2024-01-05", "2023-03-26T01:30:00+02:00", "2024-02-30", "", None]
        href = random.choice(
            ["/s/hot", "/s/hot", "/s/daily", f"{BASE_URL}/s/weekly", "s", "", None]
        )
        datasource = {
            "label": random.choice(
                ["Energy", "Energy", "ENERGY", "\tenergy ", "Co2", "Gas", None]
            ),
            "links": random.choice(
                [{"data": {"href": href}}] * 5 + [{"data": None}, None]
            ),
            "available_data": {
                "date_from": random.choice(dates),
                "date_to": random.choice(dates),
            },
        }
        return random.choice([datasource] * 9 + [None])

    listings = {
        "bld-1": [
            ("a", "/units/shared"),
            ("self", "/units/self"),
            ("b", "chain0"),
            ("a", None),
        ],
        "bld-2": [
            ("c", "shared"),
            ("d", "/units/wide"),
            ("e", "shared"),
            ("bld-2", "x/bld-2"),
        ],
        "shared": [
            ("f", "/units/loop"),
            ("g", "/units/unknown"),
            ("h", ""),
            ("i", "/units/"),
        ],
        "loop": [("j", "/units/shared"), ("k", "bld-1")],
        "self": [("hidden", None)],
        "wide": [(f"w{i}", None) for i in range(60)],
        **{f"chain{i}": [(f"link{i}", f"/units/chain{i + 1}")] for i in range(13)},
    }
    return [
        {
            "parent_id": parent,
            "list_position": position,
            "unit_id": unit,
            "unit_name": random.choice(
                ["SOLCELLER tak", "Kjøl; frys ", "x" * 300, None]
            ),
            "links": None if href is None else {"drilldown": {"href": href}},
            "datasources": random.choice(
                [[generate_datasource() for _ in range(4)]] * 6 + [[], None]
            ),
        }
        for parent, children in listings.items()
        for position, (unit, href) in enumerate(children)
    ]


def _catalog_files(_: Random) -> list[dict]:
    series = ["hot", "hourly", "daily", "weekly", "rare", "five-hourly", "zero", "flat"]
    texts = [
        "title\nunit_id,Name,Energy\nlegend\n"
        + "".join(f"{s},{s},/s/{s}\n" for s in series),
        "Måler\r\nEnergy,Cost,Name,unit_id\r\n/s/daily,,legend,\r\n"
        + "/s/daily,,Kjølerom øst/vest\r\n" * 2
        + f"\r\n{BASE_URL}/s/hot,,Kjølerom øst/vest,\r\n"
        + '/s/hourly,"1,5","Kafé ""Øst"", 2",u1\r\n \t,,blank,u2\r\n/dead,,Varmepumpe tak,u3',
        "title\nunit_id,Name,energy\nlegend\nu4,no such column,/s/daily\n",
        "",
    ]
    return [
        {"catalog_id": i, "file_name": f"{i}.csv", "file_bytes": text.encode("latin-1")}
        for i, text in enumerate(texts)
    ]


def _unit_energy(random: Random) -> list[dict]:
    end = datetime(2025, 4, 8)
    steps = {
        "hourly": HOUR,
        "five-hourly": 5 * HOUR,
        "daily": DAY,
        "weekly": WEEK,
        "rare": 9 * DAY,
    }
    points = [
        *[
            (
                name,
                ts,
                _maybe_corrupt(random, 4.0) if ts.day == 20 else random.uniform(1, 9),
            )
            for name, step in steps.items()
            for ts in _generate_timestamps(end, step, 400)
        ],
        *[
            ("hot", ts, _maybe_corrupt(random, random.random()))
            for ts in _generate_timestamps(end, 9e3 * SECOND, 800)
        ],
        *[("hot", end - 5 * DAY, _maybe_corrupt(random, 3.5))] * 1000,
        *[
            ("hot", datetime(2024, 6, 1, 0, 0, 0, microsecond), 2.0)
            for microsecond in range(3)
        ],
        *[
            ("zero", ts, 1e7 if ts.month == 1 else 0.0)
            for ts in _generate_timestamps(end, DAY, 80)
        ],
        *[("flat", ts, 0.1) for ts in _generate_timestamps(end, DAY, 80)],
        ("timeless", None, 1.0),
    ]
    return [
        {"series_url": f"{BASE_URL}/s/{name}", "start_local": ts, "energy": energy}
        for name, ts, energy in points
    ]
