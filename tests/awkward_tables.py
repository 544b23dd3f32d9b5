"""Small input tables covering edge cases: boundary values, ties, nulls, duplicates and malformed text.

All data is synthetic, including the corrupted payloads.
"""

import json

from tests.support import (
    NOW,
    TICK,
    ago,
    payload,
    raw,
    make_request,
    response,
    setting,
    snapshot,
    make_source_file,
    status,
)
from trustgauge.maturity.checklist import BUILT_IN_CHECKS

# Expected text of field `a` per payload. Covers numbers a double cast would reformat and malformed JSON that looks valid.
EXACT_FIELD_CASES = {
    '{"a": 10000000.5}': "10000000.5",
    '{"a": 0.0001, "c": "1e5,"}': "0.0001",
    '{"c": 1, "a": [1.50, {"n": 1e400}, "2.50"]}': '[1.50,{"n":1e400},"2.50"]',
    '{"a": "v1.2", "c": 1.50}': "v1.2",
    'null],"items":[{"a":"y"}': None,
    '{"a":"x"},{"_end_of_text":1}]} junk': None,
}

_MALFORMED_PAYLOADS = [
    raw(None),
    raw(""),
    raw("null"),
    raw("17"),
    raw('{"dataset_name": "a", "name": "a", '),
    raw('{"dataset_name": "a", "name": "a"} trailing'),
    raw("{'dataset_name': 'a', 'name': 'a'}"),
    raw('[{"dataset_name": "a", "name": "a"}]'),
    payload(target={"dataset_name": "a"}),
    payload(DATASET_NAME="a"),
]

_MONITORS = [
    *[payload(ago(days=8), id=1, dataset_name=" A ", active=True)] * 2,
    payload(ago(days=1), id="1", dataset="a", active="no"),
    payload(ago(days=1), id=1, table="a", active="maybe"),
    payload(None, id=2, table_name="undated", active=False),
    payload(ago(days=14), id=3, dataset_name=None, dataset="ÉTÉ"),
    payload(NOW + TICK, id=4, dataset_name="", dataset="b"),
    payload(dataset_name=0, dataset=12),
    payload(ago(days=2), id=5, dataset="a_older", kind="freshness", every_minutes=15),
    payload(id=5, dataset="a_older", kind="freshness", every_minutes=15, active=False),
    payload(id=6, dataset="a_older", kind="Freshness", every_minutes="61"),
    payload(None, id=7, dataset="undated", kind="freshness", every_minutes=1440),
    payload(dataset_name="\tc\u00a0"),
]

_ALERTS = [
    payload(
        ago(days=7),
        id=1,
        monitor_id=3,
        dataset="été",
        severity="CRITICAL",
        raised_at="2024-01-20T10:00:00Z",
    ),
    payload(
        ago(days=7) - TICK,
        id=2,
        monitor_id=1,
        dataset="été",
        priority=2,
        raised_at="2024-01-20T11:00:00Z",
    ),
    payload(
        ago(days=7) + TICK,
        id=3,
        monitor_id=3,
        dataset="été",
        raised_at="2024-01-20T12:00:01Z",
        state="open",
    ),
    *[
        payload(
            id=4,
            monitor_id=1,
            dataset_name="a",
            severity="critical",
            state="closed",
            raised_at="2024-01-30",
        )
    ]
    * 12,
    payload(
        id=4,
        monitor_id=1,
        dataset_name="a",
        state="open",
        raised_at="2024-02-30T00:00:00Z",
    ),
    payload(
        ago(days=3),
        id="4",
        dataset_name="a",
        state=None,
        raised_at="2024-01-30T00:00:00Z",
    ),
    payload(NOW + TICK, id=5, dataset_name="", severity="critical"),
    payload(None, id=6, dataset_name="b", raised_at="2024-01-01T00:00:00Z"),
    payload(ago(days=50), dataset_name="long gone"),
]

_ASSETS = [
    payload(
        ago(days=20),
        name="a",
        endorsed=True,
        owner="ann",
        steward="sam",
        upstream=["été", "A", 7, None, ""],
    ),
    payload(ago(days=10), name="a", endorsed="junk", owner="", has_lineage="Y"),
    payload(ago(days=5), name="a", endorsed=True, owner="ann", steward="sam"),
    payload(ago(days=1), name="a", endorsed=False, owner="zed"),
    payload(
        ago(days=1), title="A", endorsed_flag=" TRUE ", owner=None, dataset_name="a_old"
    ),
    payload(None, name="b", endorsed=True, upstream=["a", "c"], table_name="b_old"),
    payload(
        ago(days=7),
        name="été",
        owner_name="eve",
        steward_name="sol",
        lineage_present=1,
        upstream=["c"],
    ),
    payload(name="c", upstream=["b", "b"], lineage_present=[]),
    payload(name="a_old", title="a_older", upstream="a"),
    payload(name="", title="titled", upstream=["a"]),
]

_INVENTORY = [
    *[
        payload(
            dataset_id="1",
            dataset_name="A",
            domain_name="sales",
            business_owner=" Ann ",
            criticality="H",
        )
    ]
    * 2,
    payload(
        dataset_id="1",
        dataset_name="a",
        domain_name="sales",
        business_owner="bob",
        criticality="L",
    ),
    payload(
        dataset_id="2",
        dataset_name="a",
        domain_name="Sales",
        is_active="junk",
        technical_owner="",
    ),
    payload(dataset_id="3", dataset_name="été", contains_pii="yes", is_active=1),
    payload(dataset_id="8", dataset_name="été", sla_freshness="weekly"),
    payload(dataset_id="4", dataset_name="b", domain_name="sales", is_active="N"),
    payload(dataset_id=" ", dataset_name="", domain_name=""),
    payload(
        None,
        dataset_id=5,
        dataset_name="undated",
        domain_name="ops",
        sla_freshness="daily",
    ),
    payload(dataset_id="6", dataset_name="long gome", domain_name="ops"),
    payload(
        dataset_id="7",
        dataset_name="a_older",
        domain_name="ops",
        sla_freshness=" Hourly",
    ),
]

_RESPONSES = [
    *[response(1, '{"results": [], "data": [{"id": 1}]}')] * 2,
    response(
        2,
        '{"items": [{"id": 1}], "data": [{"id": 2, "dataset": "a"}, "text", "{}", 3, null, [1]]}',
    ),
    response(
        3,
        '{"items": [{"id": 1, "dataset": "b"}, "x", true, null, [1]], "data": []}',
        client="sdk",
    ),
    response(
        4,
        '{"results": "x", "id": 9, "value": null, "dataset_name": 0, "dataset": "0"}',
        feed="monitors",
    ),
    response(5, "7", client="sdk"),
    response(6, '"text"'),
    response(7, "null", client="sdk", status_code=302),
    response(
        8,
        '{"objects": [{"name": "a", "endorsed": "false", "owner": 5}]}',
        client="catalog",
        feed="assets",
    ),
    response(
        9,
        '[{"name": "", "title": "\\tT "}, {"name": "t", "lineage_present": []}]',
        feed="assets",
    ),
    response(10, '[{"dataset": "a"}]', ingest_id=2),
    response(11, '[{"dataset": "a"}] <html>', ingest_id=2, content_type="text/html"),
    response(12, '[{"dataset": "a"}]', ingest_id=3, status_code=400),
    response(13, None, ingest_id=4, status_code=None),
    response(14, "[]", ingest_id=5),
    response(15, '[{"dataset": "a"}]', ingest_id=None),
    response(
        16,
        json.dumps(dict.fromkeys("zyxwvutsrqpÉ")),
        ingest_id=None,
        feed="probe",
        client="catalog",
    ),
    response(17, "0.5", ingest_id=6, feed="probe"),
    response(
        18,
        "",
        ingest_id=None,
        feed="probe",
        content_type="application/json; charset=utf-8",
    ),
]

_PROPOSED_INVENTORY = [
    {
        "dataset_id": "1",
        "dataset_name": "a",
        "domain_name": "sales",
        "business_owner": "bob",
        "criticality": "L",
    },
    {"dataset_id": "3", "dataset_name": " ÉTÉ", "contains_pii": True, "is_active": "t"},
    {"dataset_id": "9", "dataset_name": "t", "domain_name": "new"},
    "stray",
    None,
]

_FILES = [
    make_source_file(
        1,
        "statuses",
        "csv",
        '\ufeffNOTES,x,Status,check_id\r\n\r\n"a, ""b""",, passed ,CHK-01\r\n,,fail\t,X',
    ),
    make_source_file(2, "statuses", "csv", "check_id,status\nCHK-01,Pass\n"),
    make_source_file(
        3, "statuses", "csv", "check_id,status,notes\nCHK-01,Pass\n,Pass,\n"
    ),
    make_source_file(4, "statuses", "csv", "check_id,status,notes\n"),
    make_source_file(
        5,
        "checklist",
        "csv",
        "check_id,dimension,check_name,weight\na,d,n,33.3\nb,d,n,33.3\nc,d,n, 3.34e1 ",
    ),
    make_source_file(
        6,
        "checklist",
        "csv",
        "weight,check_id,dimension,check_name\n1,b,\u00a0,n\nNaN,b,d,n\n,a\n,a\n9\n9",
    ),
    make_source_file(7, "checklist", "csv", ""),
    make_source_file(
        8, "datasets", "json", json.dumps({"datasets": _PROPOSED_INVENTORY})
    ),
    make_source_file(9, "datasets", "json", '{"datasets": null}'),
    make_source_file(10, "datasets", "json", '{"datasets": [{"dataset_id": "2"}'),
    make_source_file(11, "metrics", "json", '{"datasets": [{}]}'),
    make_source_file(
        12,
        "datasets",
        "yaml",
        "datasets:\n  - dataset_id: 7\n    notes: null\n  - stray\n",
    ),
]

_OVERRIDES = '[{"check_id": "CHK-09", "status": "\\u00a0FAILED\\t"}, {"check_id": 5, "notes": {"a": 1}}]'

_REQUESTS = [
    make_request(1, "evaluate", ago(days=5), env="EU/dev", run_id="", commit_sha=""),
    make_request(
        2, "evaluate", ago(days=4), env="EU/dev", status_json=" \n", commit_sha="c2"
    ),
    make_request(
        3,
        "evaluate",
        ago(days=4),
        env="EU/dev",
        status_json=_OVERRIDES,
        commit_sha="c3",
    ),
    make_request(
        4,
        "evaluate",
        ago(days=3),
        env="EU/dev",
        status_json='[{"check_id": "CHK-01"}, {"status": "Pass"}]',
    ),
    make_request(
        5,
        "evaluate",
        ago(days=3),
        env="EU/dev",
        status_json='["{\\"check_id\\": \\"CHK-01\\"}"]',
    ),
    make_request(6, "evaluate", ago(days=3), env="EU/dev", status_json="{}"),
    make_request(7, "evaluate", ago(days=60), env="", status_json="[]"),
    make_request(8, "evaluate", env="EU/dev"),
    make_request(9, "evaluate", env="équipe 007"),
    make_request(10, "baseline", ago(days=2), env="EU/dev", updated_by=""),
    make_request(11, "baseline", NOW + TICK, env="équipe 007"),
    make_request(12, "evidence", env="équipe 007", file_id=1, write_mode=" Append\t"),
    *[
        make_request(
            11 + file_id, "evidence", env="x", file_id=file_id, write_mode="append"
        )
        for file_id in (2, 3, 4, 99)
    ],
    make_request(16, "evidence", env=None, write_mode="overwrite"),
    make_request(
        17,
        "collect",
        ago(days=3),
        env="007",
        commit_sha="c",
        git_ref="refs/heads/prod",
        repo="",
    ),
    make_request(
        18,
        "collect",
        ago(days=2),
        env=" dev ",
        commit_sha="c",
        git_ref="refs/heads/dev",
    ),
    make_request(
        19, "collect", ago(days=1), env="", commit_sha="c", git_ref="refs/heads/test"
    ),
    make_request(20, "collect", commit_sha="", git_ref="refs/heads/dev"),
    make_request(21, "gate", env="EU/dev"),
    make_request(22, "gate", ago(days=9), env="EU/dev", enforcement_mode="\t"),
    make_request(23, "gate", ago(days=9) - TICK, env="EU/dev", enforcement_mode="off"),
    make_request(24, "gate", env="x", enforcement_mode="strict"),
    make_request(25, "gate", env="x"),
    make_request(26, "gate", env="*", maturity_override=" Skip\t"),
    make_request(
        27,
        "validate",
        manifest_json='{"objects": [{"name": "ALERT_PAYLOADS"}, {"name": "gone"}]}',
    ),
]

_STATUSES = [
    status("CHK-01", "Fail", "EU/dev", ago(days=30), notes=""),
    status("CHK-01", "Pass", None, ago(days=6), notes="global"),
    status("CHK-02", "Pass", "EU/dev", ago(days=5), notes=None, updated_by="b"),
    *[status("CHK-02", "Pass", "EU/dev", ago(days=5), notes="a", updated_by="a")] * 2,
    status("CHK-02", "Fail", "EU/dev", ago(days=5)),
    status("CHK-02", "pass", "EU/dev", ago(days=5) + TICK),
    status("CHK-77", "Fail", None),
    *[
        status("CHK-09", value, "x", ago(days=9 - day))
        for day, value in enumerate(["Fail", "Partial", "Fail", "Pass"])
    ],
    status("CHK-09", "Fail", "x", NOW + TICK),
    status("CHK-03", "Partial", ""),
]

EDGE_CASE_TABLES = {
    "monitor_payloads": _MONITORS + _MALFORMED_PAYLOADS,
    "alert_payloads": _ALERTS + _MALFORMED_PAYLOADS,
    "asset_payloads": _ASSETS + _MALFORMED_PAYLOADS,
    "dataset_inventory": _INVENTORY + _MALFORMED_PAYLOADS,
    "metric_definitions": [
        payload(metric_id="M", weight=" 1e1 ", formula="100 / monitor_count"),
        payload(metric_id="N", weight="1d"),
        *_MALFORMED_PAYLOADS,
    ],
    "api_responses": _RESPONSES,
    "source_files": _FILES,
    "job_requests": _REQUESTS,
    "check_definitions": [
        {**check._asdict(), "updated_at": ago(days=60)} for check in BUILT_IN_CHECKS
    ],
    "check_statuses": _STATUSES,
    "readiness_snapshots": [
        snapshot("EU/dev", ["a"], warned_reasons=["z"]),
        snapshot("EU/dev", ["a", "a"]),
        snapshot("EU/dev", None, commit_sha="c"),
        snapshot("x", ["late"]),
        snapshot("x", None, NOW + TICK),
        snapshot("", []),
    ],
    "maturity_config": [
        setting("*", " Block "),
        setting("EU/dev", "block", ago(days=3)),
        setting("EU/dev", None, ago(days=2)),
        setting("x", "room", key="channel"),
        setting("*", "7", key="keep_days", value_type="int"),
    ],
}
