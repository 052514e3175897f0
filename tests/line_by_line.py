"""Pure-Python reference that computes expected store contents from a log, line by line."""

import json
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from tests.samples import collect_multiset

_ROUTED_EVENT_TYPES = {
    "session.connect",
    "login.failed",
    "login.success",
    "command.input",
    "session.closed",
}


def expected_contents(lines):
    times_by_ip = {}
    sessions = {}
    attempts = set()
    commands = {}
    for event, event_type, event_time in _parse_events(lines):
        times_by_ip.setdefault(event["src_ip"], []).append(event_time)
        if event_type not in _ROUTED_EVENT_TYPES:
            continue
        session_id = event["session"]
        username, password, input_text = (
            "" if event.get(key) is None else str(event[key])
            for key in ("username", "password", "input")
        )
        sessions.setdefault(session_id, [event["src_ip"], event_time, None, None])
        if event_type == "session.closed":
            sessions[session_id][2:] = event_time, _parse_duration_seconds(
                event.get("duration", 0)
            )
        elif event_type == "command.input":
            commands.setdefault(
                (session_id, event_time, input_text[:255]),
                (session_id, event_time, input_text),
            )
        elif event_type != "session.connect":
            attempts.add(
                (
                    session_id,
                    event_time,
                    username[:100],
                    password[:255],
                    event_type == "login.success",
                )
            )
    return {
        "attackers": Counter(
            (src_ip, min(times), max(times)) for src_ip, times in times_by_ip.items()
        ),
        "sessions": Counter(
            (session_id, *values) for session_id, values in sessions.items()
        ),
        "auth_attempts": Counter(attempts),
        "commands": Counter(commands.values()),
    }


def routed_count(lines):
    return sum(
        event_type in _ROUTED_EVENT_TYPES for _, event_type, _ in _parse_events(lines)
    )


def stored_contents(store):
    sessions = store.sessions.join(store.attackers, "ip_id", "left").select(
        "session_id", "src_ip", "start_time", "end_time", "duration_seconds"
    )
    return {
        "attackers": collect_multiset(
            store.attackers, "src_ip", "first_seen", "last_seen"
        ),
        "sessions": collect_multiset(sessions),
        "auth_attempts": collect_multiset(
            store.auth_attempts,
            "session_id",
            "event_time",
            "username",
            "password",
            "is_success",
        ),
        "commands": collect_multiset(
            store.commands, "session_id", "event_time", "input_text"
        ),
    }


def collect_all_tables(store):
    return {
        name: collect_multiset(df) for name, df in store.snapshot()._asdict().items()
    }


def _parse_events(lines):
    for line in lines:
        try:
            event = json.loads(line)
            event_time = datetime.fromisoformat(
                event["timestamp"].partition(".")[0].rstrip("Z")
            )
        except (ValueError, TypeError):
            continue
        if event_time.tzinfo is None:
            yield event, event["eventid"].removeprefix("honeypot."), event_time


def _parse_duration_seconds(duration):
    try:
        seconds = int(Decimal(str(duration)).quantize(0, ROUND_HALF_UP))
    except InvalidOperation:
        return None
    return seconds if seconds < 2**31 else None
