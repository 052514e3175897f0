"""Builders for small test datasets. All addresses, credentials and commands are synthetic."""

import json
import os
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lurelake import schemas
from lurelake.queries import STORE_NOW

NOW = STORE_NOW

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(10,6)": pa.decimal128(10, 6),
}

ADDRESSES = [
    *(f"100.64.{subnet}.{host}" for subnet in range(6) for host in (0, 7, 130, 255)),
    "3a00:1::1",
    "3A00:0001:0000:0000:0000:0000:0000:0001",
    "3a00:2::100.64.0.1",
    "::ffff:100.64.0.7",
    "10.0.0.1",
    "100.64.0.7:22",
    "not an address",
]
USERNAMES = ["root", "Root", "róot", "róot", "root ", "", "админ", "🐝" * 100]
COUNTRIES = [None, "", "Unknown", "unknown", "Aland", "Île", "🐝land"]
RANGES = [
    {"network": "100.64.0.0/22", "country": "Aland"},
    {"network": "100.64.1.0/24", "country": "Beland"},
    {"network": "100.64.1.128/25", "country": ""},
    {"network": "100.64.2.255/32", "country": None},
    {"network": "3a00::/16", "country": "Celand"},
    {"network": "3a00:1::/32", "country": "Deland"},
    {"network": "3A00:1::/32", "country": "Eland"},
    {"network": "100.64.4.0/33", "country": "Nowhere"},
    {"network": "100.64.4.0", "country": "Nowhere"},
]


def time_at(minutes=0, **kwargs):
    """Return the timestamp at the given offset from NOW."""
    return NOW + timedelta(minutes=minutes, **kwargs)


def make_arrow_table(spec, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, spec, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def write_table(directory, spec, rows):
    os.makedirs(directory, exist_ok=True)
    pq.write_table(make_arrow_table(spec, rows), f"{directory}/{spec.name}.parquet")


def corrupt_parquet_files(directory, subdir_glob):
    """Corrupt the Parquet files in matching subdirectories so that any query reading them fails."""
    paths = list(Path(directory).glob(f"{subdir_glob}/*.parquet"))
    assert paths
    for path in paths:
        path.write_bytes(b"deliberately corrupted for the test")


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns or ["*"]).collect())


def make_event_line(
    event_type,
    session="s1",
    src_ip="100.64.0.7",
    time="2025-03-29T10:00:00.5Z",
    **fields,
):
    required_fields = {"session": session, "src_ip": src_ip, "timestamp": time}
    return json.dumps(
        {"eventid": f"honeypot.{event_type}", **required_fields, **fields}
    )


def make_log_rows(lines, first_seq=0):
    return [
        {"seq": seq, "file_name": f"honeypot.json.{1 + seq // 100}", "line": line}
        for seq, line in enumerate(lines, start=first_seq)
    ]


def make_log_df(spark, lines, first_seq=0):
    return make_df(spark, schemas.LOG_LINES, make_log_rows(lines, first_seq))


def write_log_file(directory, name, lines):
    """Write a log file with a later modification time than those already in ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    bump_mtime(directory / name)


def bump_mtime(path):
    mtime = 1_700_000_000 + len(list(path.parent.iterdir()))
    os.utime(path, (mtime, mtime))


def make_dirty_log(count=600, seed=1, sessions=None):
    """Generate a log with late, duplicate, conflicting and malformed lines across a DST transition."""
    rng = random.Random(seed)
    sessions = sessions or [f"s{i}" for i in range(40)]
    event_types = [
        "session.connect",
        "session.closed",
        "client.version",
        "login.success",
    ]
    lines = []
    for _ in range(count):
        event_time = datetime(2025, 3, 29, 23) + timedelta(
            minutes=rng.randrange(0, 300, 37)
        )
        optional_fields = {
            "username": rng.choice([*USERNAMES, "🐝" * 101, None]),
            "password": rng.choice(["", 1234, "1234", None, "p" * 255, "p" * 256]),
            "input": rng.choice(
                ["ls", "", None, "x" * 255 + "a", "x" * 255 + "b", 'a\n"b"\t']
            ),
            "duration": rng.choice([0.5, 2.5, 7, "8.49", "n/a", None, 3e10]),
        }
        line = make_event_line(
            rng.choice([*event_types, *["login.failed", "command.input"] * 2]),
            rng.choice([sessions[0], rng.choice(sessions), rng.choice(sessions)]),
            rng.choice(ADDRESSES),
            event_time.isoformat()
            + rng.choice([".25Z"] * 20 + ["Z", "", ".1+05:30", "+05:30"]),
            **{
                key: value
                for key, value in optional_fields.items()
                if rng.random() < 0.8
            },
        )
        dirty_lines = [
            line[:40],
            "",
            line + line,
            line + " junk",
            f"[{line}]",
            *lines[-50:][:5],
        ]
        lines.append(rng.choice(dirty_lines) if rng.random() < 0.15 else line)
    return lines


def make_edge_case_tables(seed=2):
    """Generate rows for every table with nulls, ties, duplicates, orphans and boundary values."""
    rng = random.Random(seed)

    def make_rows(count, key_column, **columns):
        return [
            {
                key_column: 2**33 + 3 * i,
                **{name: rng.choice(values) for name, values in columns.items()},
            }
            for i in range(count)
        ]

    boundary_times = [
        time_at(-60),
        time_at(-60, seconds=-1),
        time_at(-5),
        time_at(0),
        time_at(seconds=1),
        time_at(75),
    ]
    times = boundary_times + [
        time_at(-minutes) for minutes in (3, 31, 200, 1009, 1010, 1011, 1430, 2500)
    ]
    risk_scores = [None, *map(Decimal, ("0.00", "0.01", "20.00", "49.99", "100.00"))]
    attackers = make_rows(
        len(ADDRESSES) - 3,
        "ip_id",
        country=COUNTRIES,
        isp=[None, "Net"],
        cluster_group=[None, -1, 0, 1, 7],
        risk_score=risk_scores,
        first_seen=[None, *times],
        last_seen=[
            None,
            datetime(2025, 3, 8),
            datetime(2025, 3, 7),
            *boundary_times[:2],
        ],
    )
    for attacker, address in zip(attackers, ADDRESSES[3:]):
        attacker["src_ip"] = address
    sessions = make_rows(
        90,
        "session_id",
        ip_id=[None, 5, *(attacker["ip_id"] for attacker in attackers[2:])],
        start_time=[None, *times],
        end_time=[None, *times],
        duration_seconds=[None, 0, 5, 2**31 - 1],
    )
    for i, session in enumerate(sessions):
        session["session_id"] = f"s{i + 20}"
    session_ids = [None, "orphan"] * 4 + ["s20"] * 30 + [f"s{i}" for i in range(20, 90)]
    coordinates = [None, Decimal("-0.000001"), Decimal("0"), Decimal("48.123457")]
    locations = make_rows(
        12,
        "src_ip",
        country=COUNTRIES[:5],
        city=[None, "Unknown", "Town"],
        latitude=coordinates,
        longitude=coordinates,
        updated_at=[None, *times],
    )
    for location, address in zip(locations, ADDRESSES[::2]):
        location["src_ip"] = address
    raw_strings = [None, "", " Net "]
    raw_coordinates = [None, float("nan"), 1e9, -0.0000005, 1.2345675]
    hours = [datetime(2025, 3, 28, 20) + timedelta(hours=hour) for hour in range(7)]
    forecast_columns = {
        "hour_target": [*hours, time_at(-200)],
        "predicted_volume": [0, 9, 40],
    }
    cluster_model = [
        {
            "cluster_group": label,
            **{f"mean_{name}": 0.5 for name in schemas.FEATURES},
            **{
                f"scale_{name}": 1e12 if "duration" in name else 0.0
                for name in schemas.FEATURES
            },
            **{f"center_{name}": center for name in schemas.FEATURES},
        }
        for label, center in [(9, 0.0), (2, 0.0), (4, 1.5), (5, 1e6)]
    ]
    return {
        "log_lines": make_log_rows(make_dirty_log()),
        "attackers": attackers,
        "sessions": sessions,
        "auth_attempts": make_rows(
            400,
            "attempt_id",
            session_id=session_ids,
            event_time=[*times, datetime(2025, 3, 29, 23)],
            username=[*USERNAMES, *"abcd"],
            password=["", "1234"],
            is_success=[True, False],
        ),
        "commands": make_rows(
            120,
            "cmd_id",
            session_id=session_ids,
            event_time=[*times, datetime(2025, 3, 29, 23)],
            input_text=["", "ls", "x" * 255 + "c", "x" * 255 + "d", 'a\r\n"b"\x07🐝'],
        ),
        "attacker_geolocation": locations,
        "geo_responses": make_rows(
            90,
            "response_id",
            query_ip=[None, *ADDRESSES],
            status=["success", "success", "fail", "Success", None],
            message=[None, "reserved range"],
            country=[*COUNTRIES, "The Netherlands"],
            **dict.fromkeys(
                ["country_code", "city", "isp", "org", "as_name"], raw_strings
            ),
            lat=raw_coordinates,
            lon=raw_coordinates,
        ),
        "ip_ranges": RANGES,
        "predictions": make_rows(
            120,
            "prediction_id",
            **forecast_columns,
            forecast_run_id=[None, "", "run"],
            horizon_hours=[None, 1, 2, 1_000_000],
            model_name=[None, "", "weighted_baseline"],
            confidence_lower=[None, 0, 30],
            confidence_upper=[None, 20, 50],
            note=[None, ' "quoted" ü\n'],
            created_at=[None, time_at(-5)],
        ),
        "legacy_predictions": make_rows(
            150, "prediction_id", **forecast_columns, created_at=[None, time_at(-5)]
        ),
        "cluster_model": cluster_model,
    }


def make_skewed_tables():
    """Return the edge-case tables, skewed so that every third row is identical except for its key."""
    tables = make_edge_case_tables()
    for spec in (*schemas.STORE_TABLES, schemas.LOG_LINES, schemas.GEO_RESPONSES):
        rows, key_column = tables[spec.name], next(iter(spec.columns))
        rows[::3] = [{**rows[1], key_column: row[key_column]} for row in rows[::3]]
    return tables


LEGACY_PREDICTIONS = schemas.TableSpec(
    "legacy_predictions",
    {
        name: schemas.PREDICTIONS.columns[name]
        for name in ("prediction_id", "hour_target", "predicted_volume", "created_at")
    },
)

ALL_TABLES = (
    *schemas.STORE_TABLES,
    schemas.LOG_LINES,
    schemas.GEO_RESPONSES,
    schemas.IP_RANGES,
    schemas.CLUSTER_MODEL,
    LEGACY_PREDICTIONS,
)


def write_tables(directory, tables):
    """Write all tables to ``directory``; any missing from ``tables`` are written empty."""
    for spec in ALL_TABLES:
        write_table(directory, spec, tables.get(spec.name, []))
    return str(directory)
