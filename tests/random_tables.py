"""Seeded random input tables with frequent collisions on names, environments and timestamps.

All data is synthetic, including the truncated JSON.
"""

import json
import random

from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import (
    TICK,
    ago,
    raw,
    make_request,
    response,
    setting,
    snapshot,
    make_source_file,
    status,
)

_rng = random.Random(11)
_ABSENT = object()

_TIMESTAMPS = [
    ago(days=days, minutes=minutes) + ticks * TICK
    for days in (0, 1, 7, 8, 14, 29, 36, 46)
    for minutes, ticks in ((0, 0), (0, 1), (0, -1), (10, 0), (700, 0))
]
_PEOPLE = ("ann", "Ann ", "bob", "émile", "", None, _ABSENT, _ABSENT)
_FLAGS = (
    True,
    True,
    False,
    "yes",
    " N",
    "false",
    "junk",
    "",
    0,
    1,
    2,
    [],
    None,
    _ABSENT,
    _ABSENT,
)
_STATUS_VALUES = (
    "Pass",
    "Pass",
    "Partial",
    "Fail",
    "Fail",
    "Unknown",
    "pass",
    " FAILED",
)


def _random_choice(*options):
    return _rng.choice(options)


def _random_list(factory, max_size):
    return [factory() for _ in range(_rng.randrange(max_size + 1))]


def _make_record(**fields):
    return {key: value for key, value in fields.items() if value is not _ABSENT}


def _random_name():
    return _random_choice(
        "hot",
        f"set_{_rng.randrange(40)}",
        _random_choice(f" SET_{_rng.randrange(40)}", "", "Été", 7, None),
    )


def _value_or_absent(value):
    return value if _rng.random() < 0.1 else _ABSENT


def _random_timestamp():
    return _random_choice(*_TIMESTAMPS)


def _random_env():
    return _random_choice("hot", "hot", "a/b", "Éa ", "*", "", "unknown")


def _random_check_id():
    return f"CHK-{_random_choice(1, 2, 3, 7, 9, 9, 77):02d}"


def _serialize_with_corruption(value):
    text = json.dumps(value)
    return text[: _rng.randrange(len(text))] if _rng.random() < 0.03 else text


def _random_monitor():
    return _make_record(
        id=_random_choice(1, "1", 2, 3, 4, None),
        **{
            _random_choice(
                "dataset_name", "dataset", "table_name", "table"
            ): _random_name()
        },
        active=_random_choice(*_FLAGS),
        kind=_random_choice("freshness", "volume", _ABSENT),
        every_minutes=_random_choice(15, 1440, 99999, None),
    )


def _random_alert():
    return _make_record(
        id=_random_choice(*range(25), None),
        monitor_id=_random_choice(1, "2", 3, 9, _ABSENT),
        dataset_name=_random_choice(_random_name(), _random_name(), False, _ABSENT),
        dataset=_value_or_absent(_random_name()),
        severity=_random_choice("low", "High", "Critical", None, _ABSENT),
        priority=_value_or_absent(2),
        raised_at=_random_choice(
            *[
                f"2024-01-20T{_rng.randrange(6):02d}:{_random_choice(30, 59)}:0{_random_choice(0, 1)}Z"
            ]
            * 5,
            "soon",
        ),
        state=_random_choice("open", "closed", "acknowledged", None),
    )


def _random_asset():
    return _make_record(
        name=_random_choice(_random_name(), _random_name(), _ABSENT),
        **{key: _value_or_absent(_random_name()) for key in ("title", "dataset_name")},
        **{key: _random_choice(*_PEOPLE) for key in ("owner", "owner_name", "steward")},
        **{
            key: _random_choice(*_FLAGS)
            for key in ("endorsed", "endorsed_flag", "lineage_present", "has_lineage")
        },
        upstream=_random_choice(_random_list(_random_name, 2), _ABSENT, '["hot"]'),
    )


def _random_inventory_entry():
    return _make_record(
        dataset_id=_random_choice(*map(str, range(30)), " ", None),
        dataset_name=_random_name(),
        domain_name=_random_choice("sales", "Sales", "ops", "", None),
        business_owner=_random_choice(*_PEOPLE),
        technical_owner=_random_choice(*_PEOPLE),
        criticality=_random_choice("H", "L", None),
        sla_freshness=_random_choice("hourly", "Daily", "never", None),
        contains_pii=_value_or_absent(True),
        is_active=_random_choice(*_FLAGS),
    )


def _random_log(factory, count):
    rows = [
        raw(_serialize_with_corruption(factory()), _random_choice(*_TIMESTAMPS, None))
        for _ in range(count)
    ]
    return rows + _rng.sample(rows, count // 10) + [raw(None)]


def _random_response(response_id):
    feed, factory = _random_choice(
        ("monitors", _random_monitor),
        ("alerts", _random_alert),
        ("assets", _random_asset),
        ("probe", _random_monitor),
    )
    records = _random_list(
        lambda: _random_choice(
            factory(),
            factory(),
            factory(),
            _random_choice("{}", "x", 1, None, True, [2]),
        ),
        5,
    )
    envelope = {
        key: _random_choice(records, records, [], "[1]")
        for key in _rng.sample(["results", "data", "items"], 2)
    }
    body = _serialize_with_corruption(
        _random_choice(
            records,
            records,
            envelope,
            envelope,
            {"objects": records},
            factory(),
            "ok",
            5,
            None,
        )
    )
    overrides = {
        "fetched_at": _random_timestamp(),
        "status_code": _random_choice(*[200] * 30, 302, 404, None),
        "endpoint": f"/{feed}",
    }
    client = _random_choice("observability", "catalog", "sdk", "other")
    return response(
        response_id, body, _random_choice(*range(25), None), client, feed, **overrides
    )


def _random_csv(header, make_row):
    lines = [header, *_random_list(make_row, 6)]
    return _random_choice("\n", "\r\n").join(",".join(cells) for cells in lines)


def _random_source_file(file_id):
    def make_status_row():
        return (
            _random_choice(*_STATUS_VALUES, ""),
            _random_choice(*[_random_check_id()] * 20, ""),
            _random_choice("", "seen", '"a, b"'),
        )

    def make_check_row():
        return (
            _random_check_id(),
            _random_choice("d", "d", " "),
            _random_choice("n", "n", ""),
            _random_choice("50", " 25", "0.5", "x", ""),
        )

    kind, file_format, text = _random_choice(
        *[
            (
                "statuses",
                "csv",
                _random_csv(("Status", "check_id", "notes"), make_status_row),
            )
        ]
        * 2,
        (
            "checklist",
            "csv",
            _random_csv(
                ("check_id", "dimension", "check_name", "weight"), make_check_row
            ),
        ),
        (
            "datasets",
            "json",
            _serialize_with_corruption(
                {"datasets": _random_list(_random_inventory_entry, 6)}
            ),
        ),
    )
    return make_source_file(file_id, kind, file_format, text)


def _random_request(request_id):
    overrides = _random_list(
        lambda: _make_record(
            check_id=_random_check_id(),
            status=_random_choice(*_STATUS_VALUES),
            notes=_value_or_absent("n"),
        ),
        3,
    )
    return make_request(
        request_id,
        _random_choice(
            "evaluate",
            "evaluate",
            "gate",
            "gate",
            "collect",
            "evidence",
            _random_choice("baseline", "Gate"),
        ),
        _random_timestamp(),
        env=_random_choice(_random_env(), _random_env(), None, "new"),
        run_id=_random_choice("r", "", None),
        commit_sha=_random_choice(*"abcdefgh", "", None),
        git_ref=f"refs/heads/{_random_choice('dev', 'test', 'prod', 'other')}",
        status_json=_random_choice(None, "", _serialize_with_corruption(overrides)),
        file_id=_random_choice(*range(45), None),
        write_mode=_random_choice("append", " Append", "dry_run", None),
        updated_by=_random_choice("ann", "", None),
        enforcement_mode=_random_choice("", None, None, " BLOCK", "off", "junk"),
        maturity_override=_random_choice("none", None, None, "Skip ", "warn_only"),
    )


def _random_status():
    extra_fields = {
        "notes": _random_choice(None, "", "a", "b"),
        "updated_by": _random_choice(None, "x", "y"),
    }
    return status(
        _random_check_id(),
        _random_choice(*_STATUS_VALUES),
        _random_choice(_random_env(), _random_env(), _random_env(), None),
        _random_timestamp(),
        **extra_fields,
    )


def _random_snapshot():
    blocked_reasons, warned_reasons = (
        _random_choice(None, [], ["a"], ["a", "a"], ["b"]) for _ in range(2)
    )
    return snapshot(
        _random_env(),
        blocked_reasons,
        _random_timestamp(),
        _random_choice("r1", "r2"),
        warned_reasons=warned_reasons,
        commit_sha=_random_choice(None, "c"),
    )


def _random_setting():
    key = _random_choice("enforcement_mode", "enforcement_mode", "channel", "keep_days")
    value_type = "int" if key == "keep_days" else _random_choice("string", "json")
    return setting(
        _random_env(),
        _random_choice("block", " Block", "warn", "off", "junk", "", None),
        _random_timestamp(),
        key,
        value_type,
    )


_RESPONSES = [_random_response(response_id) for response_id in range(150)]

RANDOM_TABLES = EDGE_CASE_TABLES | {
    "monitor_payloads": _random_log(_random_monitor, 120),
    "alert_payloads": _random_log(_random_alert, 500),
    "asset_payloads": _random_log(_random_asset, 400),
    "dataset_inventory": _random_log(_random_inventory_entry, 90),
    "api_responses": _RESPONSES + _RESPONSES[::9],
    "source_files": [_random_source_file(file_id) for file_id in range(40)],
    "job_requests": [_random_request(request_id) for request_id in range(600)],
    "check_statuses": [_random_status() for _ in range(400)],
    "readiness_snapshots": [_random_snapshot() for _ in range(200)],
    "maturity_config": [_random_setting() for _ in range(70)],
}
