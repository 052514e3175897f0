import json

import pytest

from lurelake import schemas
from lurelake.sources.database import Database
from tests.samples import (
    NOW,
    time_at,
    make_df,
)


def test_database_read_maps_alternate_column_names(spark):
    columns = {"cmd_id": "int", "timestamp": "timestamp_ntz", "input": "string"}
    external_spec = schemas.TableSpec("commands", columns)
    database = Database("jdbc:derby:memory:existing;create=true")
    database.write(
        external_spec,
        make_df(spark, external_spec, [{"cmd_id": 1, "timestamp": NOW, "input": "ls"}]),
    )
    assert database.read(spark, schemas.COMMANDS).collect() == [(1, None, NOW, "ls")]


EXISTING_TABLE_DDL = [
    """attackers (ip_id BIGINT PRIMARY KEY, src_ip VARCHAR(45) NOT NULL UNIQUE, country VARCHAR(99),
        isp VARCHAR(99), cluster_group INT, risk_score DECIMAL(5,2), first_seen TIMESTAMP,
        last_seen TIMESTAMP, remark VARCHAR(9) DEFAULT 'theirs')""",
    """sessions (session_id VARCHAR(64) PRIMARY KEY, ip_id BIGINT REFERENCES attackers,
        start_time TIMESTAMP, end_time TIMESTAMP, duration_seconds INT)""",
    """auth_attempts (attempt_id BIGINT PRIMARY KEY, session_id VARCHAR(64) REFERENCES sessions,
        "timestamp" TIMESTAMP, username VARCHAR(255), password VARCHAR(255), is_success BOOLEAN)""",
    """commands (cmd_id BIGINT PRIMARY KEY, session_id VARCHAR(64) REFERENCES sessions,
        "timestamp" TIMESTAMP, "input" CLOB)""",
]


def test_database_is_configured_from_spark_session(spark, settings):
    # These are dummy test credentials.
    options = {"url": "jdbc:other:db", "password": "made-up", "numPartitions": "2"}
    settings({f"spark.lurelake.jdbc.{name}": value for name, value in options.items()})
    database = Database.from_session(spark)
    assert database == Database("jdbc:other:db", {"password": "made-up"}, connections=2)
    assert "made-up" not in repr(database)
