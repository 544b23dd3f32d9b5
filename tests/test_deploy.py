"""Tests for bootstrapping, deployment and the end-to-end quality flow. The malformed files are synthetic."""

import json

import pytest
import yaml
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    collect_as_dict,
    report,
    make_source_file,
)
from trustgauge.sinks.table import Table
from trustgauge.sources.files import parse_definition_files, read_files
from trustgauge.sources.tables import read_table


def test_parse_definition_files_returns_payloads_or_error(spark):
    cases = [
        ("json", '{"datasets": [{"a": null}, "x", 1]}', [{"a": None}, "x", 1]),
        ("json", '{"metrics": [{}]}', []),
        ("json", '{"datasets": "[{}]"}', "the key datasets holds no list"),
        ("json", "[{}]", "the document is not a mapping"),
        ("json", "", "not valid json"),
        (
            "yaml",
            "datasets:\n  - {a: null, since: 2024-01-02}\n  - '{}'\n",
            [{"a": None, "since": "2024-01-02"}],
        ),
        ("yaml", "# only a comment\n", []),
        ("yaml", "datasets:\n", "the key datasets holds no list"),
        ("yaml", "- 1\n", "the document is not a mapping"),
        ("yaml", 'datasets: ["open', "not valid yaml"),
        ("yaml", "datasets: !!python/name:os.getcwd", "not valid yaml"),
        ("yaml", "datasets: [!!bool maybe]", "not valid yaml"),
        ("txt", '{"datasets": [{}]}', "the format is neither json nor yaml"),
    ]
    files_df = make_df(
        spark,
        [make_source_file(i, "datasets", *case[:2]) for i, case in enumerate(cases)],
        "source_files",
    )
    parsed = collect_as_dict(
        parse_definition_files(files_df), "file_id", "problem", "payloads"
    )
    actual = [
        problem or list(map(json.loads, payloads))
        for _, (problem, payloads) in sorted(parsed.items())
    ]
    assert actual == [case[2] for case in cases]


def test_read_files_includes_empty_files(spark, tmp_path):
    for name, text in {
        "cut off.json": "",
        "blank.yml": "",
        "é 100%.JSON": '\ufeff{"datasets": [{}]}',
    }.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    parsed_df = parse_definition_files(
        read_files(spark, "datasets", [str(tmp_path)])
    ).select("problem", "payloads")
    assert_same_rows(
        parsed_df.collect(), [("not valid json", []), (None, []), (None, ["{}"])]
    )
