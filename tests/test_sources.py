"""Tests for reading lead and transcript folders. All data is synthetic, and much of it is deliberately malformed."""

import csv
import json
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.plans import ingest
from leadloom.sources import csv_files, lead_files, transcripts
from leadloom.sources.folders import read_folder
from leadloom.sources.strict_json import with_json
from tests.support import (
    AS_OF,
    CSV_HEADER,
    at,
    collect_by_key,
    make_csv_record,
    get_executed_plan,
    make_df,
    make_message,
    records,
    make_thread_json,
    write_files,
)


def test_strict_json_accepts_only_a_single_well_formed_object(spark):
    valid = {
        ' {"a": 1}\n': 1,
        '{"a": 1, "a": 2}': 2,
        '{"b": [{}], "a": 3}': 3,
        "{}": None,
    }
    valid |= {'{"a": 4, "_seal": "x"}': 4, '{"entries": 1, "broken": "x", "a": 5}': 5}
    invalid = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
        '{"a": 1,}',
        '{"b": NaN}',
        '{"a": 01}',
    ]
    invalid += [
        '[{"a": 1}]',
        "null",
        "7",
        "",
        None,
        '{"a": 1',
        '{"b": "\t"}',
        '{"a": "one"}',
        '{"a": 1},{"_seal": 0}]} x',
    ]
    invalid += [
        '{"a": 1}}}',
        '{"a": 1}, "more": null',
        '{"a": 1}}, "entries": {"again": {"a": 2}',
    ]
    parsed_df = with_json(
        make_df(spark, "text STRING", zip([*valid, *invalid])),
        "value",
        F.col("text"),
        "a INT",
    )
    assert collect_by_key(parsed_df, "text", "value") == {
        text: {"a": a} for text, a in valid.items()
    } | dict.fromkeys(invalid)


def test_csv_records_are_loaded_verbatim_or_quarantined(warehouse, tmp_path):
    valid_lines = [
        make_csv_record(
            id="1", name='"Ada ""A"", B"', company='"two\r\nlines"', has_budget=" True "
        )
        + "\r\n",
        "\r\n\n",
        make_csv_record(id="", name="#no id\\", company='""', created_date="") + "\r\n",
        make_csv_record(
            id="1",
            name="again",
            num_emails_opened="2147483647",
            created_date='"2024-02-29"',
        )
        + "\n",
    ]
    rejections = {
        make_csv_record(num_emails_opened="2147483648"): "unreadable num_emails_opened",
        make_csv_record(id="1.0"): "unreadable id",
        make_csv_record(employee_count=" 5"): "unreadable employee_count",
        make_csv_record(created_date="2025-02-29"): "unreadable created_date",
        make_csv_record(created_date="2025-2-3"): "unreadable created_date",
        make_csv_record() + ",": "not 18 fields",
        "2,short": "not 18 fields",
        '3,"never closed': "not 18 fields",
    }
    files = {
        "a b+c%.csv": CSV_HEADER + "\r\n" + "".join(valid_lines),
        "bad.csv": "\n".join([CSV_HEADER, *rejections]),
    }
    folder = write_files(
        tmp_path / "drop [1]",
        files | {"bare.csv": CSV_HEADER, "void.csv": "", "other.json": "[]"},
    )

    assert ingest.load_lead_csvs(warehouse, folder) == {
        "raw_leads": 3,
        "rejected_lead_records": len(rejections),
    }
    loaded_df = warehouse["raw_leads"].read().orderBy("row_no")
    assert loaded_df.select(
        "filename", "id", "name", "company", "has_budget", "created_date"
    ).collect() == [
        ("a b+c%.csv", 1, 'Ada "A", B', "two\r\nlines", " True ", date(2025, 1, 1)),
        ("a b+c%.csv", None, "#no id\\", None, None, None),
        ("a b+c%.csv", 1, "again", None, None, date(2024, 2, 29)),
    ]
    assert sorted(
        row["reason"] for row in records(warehouse["rejected_lead_records"].read())
    ) == sorted(rejections.values())


@pytest.mark.parametrize("block_size", ["128m", "997"])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, settings, block_size):
    settings({"spark.sql.files.maxPartitionBytes": block_size})
    rng, tokens = random.Random(1), [
        '"',
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        "\r\n",
        " ",
        "\x00",
        "#",
        "👍",
        "null",
    ]
    names = {
        lead_id: "".join(rng.choices(tokens, k=1 + lead_id % 5))
        for lead_id in range(2000)
    }
    with open(tmp_path / "leads.csv", "w", encoding="utf-8", newline="") as csv_file:
        writer = csv.DictWriter(csv_file, CSV_HEADER.split(","))
        writer.writeheader()
        writer.writerows(
            {"id": lead_id, "name": name} for lead_id, name in names.items()
        )
    assert (
        collect_by_key(
            lead_files.select_accepted(lead_files.read_csv_records(spark, tmp_path)),
            "id",
            "name",
        )
        == names
    )


@pytest.mark.parametrize(
    "name",
    ['5" disk', "two\nlines", '"\n' * 9, "long\n" * 300],
    ids=lambda name: repr(name[:9]),
)
def test_csv_is_split_across_tasks_unless_fields_are_multiline(
    warehouse, tmp_path, settings, monkeypatch, name
):
    monkeypatch.setattr(csv_files, "MIN_SPLIT_BYTES", 1000)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    csv_field = '"' + name.replace('"', '""') + '"' if "\n" in name else name
    row_count = 20_000 // (len(name) + 40)
    lines = [
        CSV_HEADER,
        *(
            make_csv_record(id=str(lead_id), name=csv_field)
            for lead_id in range(row_count)
        ),
        "",
        "2,short",
    ]
    folder = write_files(
        tmp_path / "drop", {"huge.csv": "\r\n".join([*lines, make_csv_record(id="x")])}
    )
    assert ingest.load_lead_csvs(warehouse, folder) == {
        "raw_leads": row_count,
        "rejected_lead_records": 2,
    }
    loaded_df = warehouse["raw_leads"].read()
    assert (loaded_df.select(F.input_file_name()).distinct().count() > 1) == (
        "\n" not in name
    )
    assert loaded_df.orderBy("row_no").select("id", "name").collect() == [
        (lead_id, name) for lead_id in range(row_count)
    ]


def test_very_wide_records_are_rejected_without_failing_load(warehouse, tmp_path):
    wide_records = ["x," * 300_000, '"\n",' * 300_000]
    folder = write_files(
        tmp_path / "drop",
        {"wide.csv": "\n".join([CSV_HEADER, *wide_records, make_csv_record()])},
    )
    assert ingest.load_lead_csvs(warehouse, folder) == {
        "raw_leads": 1,
        "rejected_lead_records": 2,
    }


@pytest.mark.parametrize("split_bytes", [0, csv_files.MIN_SPLIT_BYTES])
def test_split_and_whole_file_reads_match_without_python_udfs(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(csv_files, "MIN_SPLIT_BYTES", split_bytes)
    invalid_lines = [
        "x," * 300_000 + "x",
        CSV_HEADER,
        make_csv_record(id=" 1", name='"a ""b"", c"'),
        "," * 16,
    ]
    valid_lines = [
        make_csv_record(id="1", name='" a,""b"" "'),
        make_csv_record(id="2", name=" \\", created_date='""'),
        "," * 17,
    ]
    folder = write_files(
        tmp_path / "drop",
        {
            "a.csv": "\r\n".join(
                [CSV_HEADER, *invalid_lines, " \t", "", *valid_lines, ""]
            )
        },
    )
    df = lead_files.read_csv_records(spark, folder)
    assert collect_by_key(lead_files.select_accepted(df), "id", "name") == {
        1: ' a,"b" ',
        2: " \\",
        None: None,
    }
    assert sorted(
        row["content"].rstrip("\r") for row in records(lead_files.select_rejected(df))
    ) == sorted(invalid_lines)
    assert lead_files.select_rejected(df).count() == len(invalid_lines)
    assert "FileScan csv" in get_executed_plan(df) and not re.search(
        "Python|Arrow|Exchange", get_executed_plan(df)
    )


def test_unclosed_quote_rejects_only_its_own_line(warehouse, tmp_path):
    lines = [
        CSV_HEADER,
        make_csv_record(name='"closed"'),
        '2,"never closed',
        *[make_csv_record()] * 1000,
    ]
    folder = write_files(tmp_path / "drop", {"a.csv": "\n".join(lines)})
    assert ingest.load_lead_csvs(warehouse, folder) == {
        "raw_leads": 1001,
        "rejected_lead_records": 1,
    }


@pytest.mark.parametrize("split_bytes", [0, csv_files.MIN_SPLIT_BYTES])
def test_corrupt_bytes_do_not_fail_load_or_drop_preceding_records(
    warehouse, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(csv_files, "MIN_SPLIT_BYTES", split_bytes)
    rng = random.Random(1)
    tokens = [b'"', b'"', b",", b"\n", b"\r", b" ", b"x", b"\x00", b"\xff"]
    corrupt_suffixes = [
        b"".join(rng.choices(tokens, k=4**power))
        for power in range(9)
        for _ in range(4)
    ]
    corrupt_suffixes += [b'"' + pattern * 100_000 for pattern in (b'x"', b'" ', b' "x')]
    prefix = f"\ufeff{CSV_HEADER}\n{make_csv_record(name='Zo?')}\n".encode().replace(
        b"?", b"\xeb"
    )
    (folder := tmp_path / "drop").mkdir()
    for i, suffix in enumerate(corrupt_suffixes):
        (folder / f"{i}.csv").write_bytes(prefix + suffix)
    assert ingest.load_lead_csvs(warehouse, str(folder))["rejected_lead_records"] > len(
        corrupt_suffixes
    )
    assert warehouse["raw_leads"].read().filter(
        "id = 9 AND name = 'Zo\ufffd'"
    ).count() == len(corrupt_suffixes)


def test_blank_lines_before_header_are_skipped(warehouse, tmp_path):
    folder = write_files(
        tmp_path / "drop",
        {"late.csv": "\r\n".join(["", "\n", CSV_HEADER, make_csv_record(), ""])},
    )
    assert ingest.load_lead_csvs(warehouse, folder) == {
        "raw_leads": 1,
        "rejected_lead_records": 0,
    }


def test_json_numbers_in_string_fields_stay_verbatim_and_no_key_is_reserved(spark):
    content = '[{"phone":15551234567.0, "lead_id": -1E3, "notes": {"a": 1.5}, "email": "\\" 2.50", "_seal": "x"}]'
    parsed_df = lead_files.parse_json_leads(
        make_df(spark, schemas.FILE, [("a.json", content)])
    )
    assert collect_by_key(parsed_df, "lead_id", "phone", "notes", "email") == {
        "-1E3": ("15551234567.0", '{"a":1.5}', '" 2.50')
    }


def test_json_leads_are_typed_and_malformed_files_are_quarantined(
    spark, warehouse, tmp_path
):
    leads = [
        {"lead_id": 12, "company_size": 40, "notes": " é\n", "extra": [1]},
        {"lead_id": "012", "company_size": "40", "notes": {"a": [True]}},
        {"lead_id": None, "company_size": 40.5},
        {"company_size": 2**40},
    ]
    malformed = {
        "cut.json": '[{"lead_id": "1"}, {"lead',
        "object.json": '{"lead_id": "1"}',
        "tail.json": "[{}] []",
    }
    malformed |= {
        "mixed.json": "[{}, 3]",
        "hole.json": "[{}, null]",
        "null.json": "null",
    }
    folder = write_files(
        tmp_path / "drop",
        {"ok.json": json.dumps(leads, indent=1), "none.json": "[]"} | malformed,
    )

    leads_df = ingest.read_lead_files(warehouse, read_folder(spark, folder, "*.json"))
    actual = collect_by_key(leads_df, "position", "lead_id", "company_size", "notes")
    assert actual == {
        0: ("12", 40, " é\n"),
        1: ("012", None, '{"a":[true]}'),
        2: (None,) * 3,
        3: (None,) * 3,
    }
    assert (
        collect_by_key(warehouse["rejected_lead_files"].read(), "filename", "content")
        == malformed
    )


def test_call_lead_id_is_parsed_from_filename(spark, tmp_path):
    lead_ids = {
        "lead_020_call5.txt": "20",
        "lead_7.v2.txt": "7",
        "lead_000.txt": "0",
        f"a_{'9' * 25}.txt": "9" * 25,
    }
    lead_ids |= dict.fromkeys(
        [
            "notes.txt",
            "lead_x.txt",
            "lead__3.txt",
            "lead_-3.txt",
            "lead_3x.txt",
            "lead_3 .txt",
        ],
        "0",
    )
    ignored_files = {
        "lead_1.TXT": "x",
        ".lead_1.txt": "x",
        "_1.txt": "x",
        "lead_1.txt.partial": "x",
        "lead_2.txt": "",
    }
    folder = write_files(
        tmp_path / "drop", dict.fromkeys(lead_ids, " a\r\nb\r👍\n") | ignored_files
    )
    files_df = read_folder(spark, folder, "*")
    calls = collect_by_key(
        transcripts.parse_calls(files_df),
        "filename",
        "lead_id",
        "raw_content",
        "char_count",
    )
    assert calls == {
        filename: (lead_id, " a\nb\n👍\n", 7) for filename, lead_id in lead_ids.items()
    }


def test_threads_render_in_array_order_using_last_duplicate_header(spark):
    messages = [
        make_message(
            "<p>Hi &amp; bye</p>",
            ("Date", "Tue"),
            ("From", "a"),
            ("From", "b"),
            ("from", "c"),
        ),
        {"payload": {"body": {}}},
        make_message("x", ("Date", "Mon"), ("Date", None)),
    ]
    files_df = make_df(
        spark,
        schemas.FILE,
        [("lead_9.json", make_thread_json(4, *messages)), ("bare.json", "{}")],
    )
    assert collect_by_key(
        transcripts.flatten_threads(files_df),
        "filename",
        "lead_id",
        "raw_content",
        "bodies_only",
    ) == {
        "lead_9.json": (
            "4",
            "[Tue] FROM: b\nHi & bye\n\n---\n\n[unknown] FROM: unknown\n\n\n---\n\n[unknown] FROM: unknown\nx",
            "Hi &amp; bye\n\n---\n\n\n\n---\n\nx",
        ),
        "bare.json": ("0", "", ""),
    }


def test_malformed_threads_are_flagged_and_quarantined(warehouse, tmp_path):
    invalid_contents = [
        make_thread_json(1, make_message("x"))[:-1],
        make_thread_json(1, {"payload": {}}),
        make_thread_json(1, None),
        "[{}]",
        " ",
        '{"messages": 3}',
    ]
    malformed = {f"{i}.json": content for i, content in enumerate(invalid_contents)}
    valid = {
        "ok.json": make_thread_json(
            None, {"id": "m", **make_message("x")}, make_message("y")
        ),
        "null.json": '{"messages": null}',
    }
    threads_df = ingest.read_threads(
        warehouse, write_files(tmp_path / "drop", malformed | valid)
    )
    assert collect_by_key(
        threads_df, "filename", "malformed", "lead_id", "message_count", "message_ids"
    ) == {
        **dict.fromkeys(malformed, (True, None, None, None)),
        "ok.json": (False, "0", 2, ["m", None]),
        "null.json": (False, "0", 0, []),
    }
    assert (
        collect_by_key(warehouse["rejected_threads"].read(), "filename", "content")
        == malformed
    )


def test_invalid_latest_delivery_does_not_fall_back_to_earlier_one(spark):
    deliveries = [
        (1, "lead_1.txt", "newest", at(9)),
        (2, "lead_1.txt", "logged late", at(1)),
        (3, "lead_2.json", make_thread_json(2), at(5)),
        (4, "lead_2.json", "{", at(5)),
        (5, "lead_3.txt", "was here", at(1)),
        (6, "lead_3.txt", "", at(2)),
    ]
    loaded_df = transcripts.from_deliveries(
        make_df(spark, schemas.DELIVERY, deliveries), "raw_content"
    )
    assert collect_by_key(loaded_df, "filename", "raw_content") == {
        "lead_1.txt": "newest"
    }


def test_load_overwrites_previous_load_and_empty_folder_gives_zero_counts(
    warehouse, tmp_path
):
    def load_and_audit(folder):
        report = ingest.load_warehouse(warehouse, folder, folder, AS_OF)
        return report, collect_by_key(
            ingest.audit_load(warehouse),
            "table_name",
            "row_count",
            "lead_count",
            "rejected",
        )

    csv_content = "\n".join(
        [
            CSV_HEADER,
            *[make_csv_record(id="5", has_budget="True")] * 6,
            make_csv_record(id=""),
            "junk",
        ]
    )
    files = {
        "leads.csv": csv_content,
        "lead_5.txt": "hello",
        "memo.txt": "hello",
        "cut.json": "{",
    }
    report, counts = load_and_audit(write_files(tmp_path / "full", files))
    assert counts == {
        "raw_leads": (7, 1, 1),
        "leads_final": (6, 1, 1),
        "raw_transcripts": (2, 2, 1),
    }
    assert set(counts) < set(report["tables"])
    assert (len(report["preview"]), report["statistics"]["has_budget"]) == (5, 6)

    assert load_and_audit(write_files(tmp_path / "empty", {}))[1] == dict.fromkeys(
        counts, (0, 0, 0)
    )


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_folder(spark, tmp_path / "nowhere", "*")
