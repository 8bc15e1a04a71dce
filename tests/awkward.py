"""Generators for small synthetic tables that cover the edge cases their schemas allow.

Values are sampled from short lists, so ties, nulls, duplicates and key skew are common. The
malformed JSON is intentional.
"""

import datetime
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MIDNIGHT_MS = 1_741_046_400_000
APPS = ["hot"] * 12 + [f"app-{i}" for i in range(20)] + ["App-1", "app é+%20"]
HOSTS = ["w1.a.test"] * 4 + [
    "w1.b.test",
    "W1",
    " w1",
    "",
    ".",
    ".x",
    "10.0.0.7",
    "10.9.9.9",
    "h" * 35,
    None,
]
MESSAGES = [
    None,
    "",
    " ",
    "disk.full",
    "Disk.full",
    "row 17 of 2000",
    "row 3 of 4",
    "two\nlines 5",
    "🚫" * 31,
    "ｚ",
    "x" * 29 + ".a",
    "x" * 29 + " b",
    "UNKNOWN",
    "٣ digits",
]
ERROR_STRINGS = MESSAGES + [
    "FetchFailed(BlockManagerId(1, w1.a.test, 7337, None), shuffleId=1)",
    "FetchFailed(BlockManagerId(2, , 7337)",
    "FetchFailed(BlockManagerId(3, no-comma-follows",
    "FetchFailed(null, shuffleId=1, reduceId=2)",
    " FetchFailed(BlockManagerId(4, padded, 1)",
]
REASONS = (
    ["Success"] * 8
    + ["ExceptionFailure"] * 3
    + ["FetchFailed", "TaskKilled", "Resubmitted", "success", None]
)
VOLUMES = [None, 0, 0, 1, 2, 5, 1000, 2**40]
TEXTS = [
    None,
    "",
    " pad ",
    "null",
    "NULL",
    '"q"',
    "tab\there",
    "a\nb",
    "a\rb",
    "\\",
    "é",
    "e\u0301",
    "😀" * 20,
    "😀" * 21,
    "\ufeffmarked",
    "\u2028",
    "\x00",
]
INVALID_JSON_OBJECTS = [
    "",
    " ",
    "plain text",
    "42",
    "null",
    '"text"',
    "[]",
    '[{"id":1}]',
    '{"id":1',
    '{"id":1} x',
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    '{"id":1}]',
    '{"id":1,}',
    "{'id':1}",
    '{"id":1,"amount":NaN}',
    '{"id":01}',
    '{"id":1,"name":"raw\ttab"}',
    '{"id":1,"name":"\\q"}',
]


def write_tables(output_dir: Path, seed: int, empty: bool = False) -> str:
    """Write each table to ``output_dir`` as three Parquet files and return the directory path."""
    rng = random.Random(seed)
    for name, table in _generate_tables(rng).items():
        table = table.take(rng.sample(range(len(table)), len(table)))
        (output_dir / f"{name}.parquet").mkdir()
        part_size = 0 if empty else len(table) // 3 + 1
        for part in range(3):
            pq.write_table(
                table.slice(part * part_size, part_size),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, pa.Table]:
    def make_table(
        rows: list[dict], add_duplicates: bool = False, **types: pa.DataType
    ) -> pa.Table:
        rows = rows + (
            rng.sample(rows, len(rows) // 10) + rows[:1] * 20 if add_duplicates else []
        )
        return pa.table(
            {
                name: pa.array([row[name] for row in rows], types.get(name))
                for name in rows[0]
            }
        )

    def make_text_table(key_col: str, text_col: str) -> pa.Table:
        return make_table(
            [{key_col: i, text_col: rng.choice(TEXTS)} for i in range(25)]
        )

    int32 = pa.int32()
    feed_types = {
        "amount": pa.decimal128(18, 2),
        "attrs": pa.map_(pa.string(), pa.string()),
        "point": pa.struct({"x": int32, "y": int32}),
    }
    return {
        "task_events": make_table(
            _task_events(rng), add_duplicates=True, task_index=int32, attempt=int32
        ),
        "app_runs": make_table(_generate_app_runs(rng)),
        "audit_events": make_table(
            _generate_audit_events(rng), add_duplicates=True, seq=int32
        ),
        "job_settings": make_table(_generate_job_settings(rng), line_no=int32),
        "event_log_lines": make_table(_generate_event_log_lines(rng)),
        "metric_updates": make_table(
            _generate_metric_updates(rng), add_duplicates=True
        ),
        "name_lines": make_table(
            [{"line_id": i - 5, "value": rng.choice(TEXTS)} for i in range(60)]
        ),
        "feed_lines": make_table(_generate_feed_lines(rng)),
        "feed_records": make_table(
            feed_rows := _generate_feed_records(rng), add_duplicates=True, **feed_types
        ),
        "nation": make_text_table("n_nationkey", "n_name"),
        "customer": make_text_table("c_custkey", "c_name"),
        **{
            name: make_text_table("key", "text")
            for name in ("orders", "lineitem", "events", "documents", "embeddings")
        },
        "feed_copy": make_table(
            feed_rows[20:] + _generate_feed_records(rng)[:10],
            add_duplicates=True,
            **feed_types,
        ),
        "executor_log_lines": make_table(_generate_event_log_lines(rng)),
    }


def _random_boundary_timestamp(rng: random.Random) -> int:
    """Return a timestamp within 1 ms of a 30-second boundary, near a UTC midnight, the next one or the epoch."""
    base_ms = rng.choice([MIDNIGHT_MS] * 6 + [MIDNIGHT_MS + 86_400_000, 0])
    return base_ms + rng.randrange(-50, 50) * 30_000 + rng.choice([0, 0, 0, 1, -1])


def _task_events(rng: random.Random) -> list[dict]:
    rows = []
    for event_id in rng.sample(range(-100, 2000), 700):
        launch_ms = _random_boundary_timestamp(rng)
        rows.append(
            {
                "event_id": event_id,
                "app_id": rng.choice(APPS),
                "task_id": rng.randrange(50),
                "stage_id": rng.randrange(2),
                "task_index": rng.randrange(12),
                "attempt": rng.randrange(5),
                "speculative": rng.random() < 0.3,
                "executor_id": rng.choice([None, "1", "2", "02"]),
                "host": rng.choice(HOSTS),
                "launch_ms": launch_ms,
                "finish_ms": launch_ms
                + rng.choice([-30_000, 0, 30_000, 30_000, 60_000, 90_000, 1_800_000]),
                "reason": rng.choice(REASONS),
                "has_exception": rng.random() < 0.8,
                "exception_message": rng.choice(MESSAGES),
                "has_cause": rng.random() < 0.4,
                "cause_message": rng.choice(MESSAGES),
                "error_string": rng.choice(ERROR_STRINGS),
                **{
                    metric: rng.choice(VOLUMES) if event_id % 7 else None
                    for metric in (
                        "bytes_read",
                        "records_read",
                        "bytes_written",
                        "records_written",
                    )
                },
                "received_ms": MIDNIGHT_MS + rng.randrange(8) * 43_200_000,
            }
        )
    return rows


def _generate_run_ids() -> list[str]:
    return sorted(set(APPS)) + [f"run-{i}" for i in range(150)]


def _generate_app_runs(rng: random.Random) -> list[dict]:
    app_names = (
        ["job-0"] * 10
        + ["job-1", "job-2"] * 3
        + [f"job-{i}" for i in range(14)]
        + ["UNKNOWN", None]
    )
    rows = []
    for app_id in _generate_run_ids():
        start_ms = MIDNIGHT_MS + rng.randrange(-6, 6) * 300_000
        duration_ms = rng.choice(
            [None, -1, 0, 60_000, 1_500_000, 3_000_000, 90_000_000]
        )
        row = {
            "app_id": app_id,
            "app_name": rng.choice(app_names),
            "driver_host": rng.choice(HOSTS),
        }
        rows.append(
            row
            | {
                "start_ms": start_ms,
                "end_ms": None if duration_ms is None else start_ms + duration_ms,
            }
        )
    return [row for row in rows if rng.random() < 0.9]


def _generate_audit_events(rng: random.Random) -> list[dict]:
    return [
        {
            "app_id": app_id,
            "seq": seq,
            "event": rng.choice(
                ["start", "start", "success", "success", "success", "error", "Error"]
            ),
            "event_ms": MIDNIGHT_MS + rng.randrange(-5, 6) * 300_000,
            "records": rng.choice([None, 0, 10, 10, 20, 21, 40, 1000]),
            "elapsed_ms": rng.choice([None, 5, 5, 10, 11, 20, 400]),
            "error": rng.choice(MESSAGES),
        }
        for app_id in _generate_run_ids()
        for seq in range(rng.randrange(5))
    ]


def _generate_job_settings(rng: random.Random) -> list[dict]:
    rows = []
    for job in range(60):
        source = rng.randrange(3 if job < 6 else 45)
        target = source + rng.choice([0, 1, 1, 1, 1, 2, 2, 3, -1, -3])
        lines = [
            ("read.path", "/overridden"),
            ("read.path", f"/p{source}"),
            ("write.path", f"/p{target}"),
        ]
        lines += rng.choice(
            [[]] * 20
            + [[("read.path", "")], [("write.path", "")], [("write.path", "/p1/")]]
        )
        lines += [("Write.Path", "/p2"), ("read.format", "json")]
        rows += [
            {
                "app_name": f"job-{job}",
                "line_no": line_no,
                "setting": setting,
                "value": value,
            }
            for line_no, (setting, value) in enumerate(lines)
            if rng.random() < 0.97
        ]
    return rows


def _drop_or_null_fields(rng: random.Random, fields: dict) -> dict:
    """Return a copy of ``fields`` with a few entries randomly dropped or set to null."""
    return {
        name: None if rng.random() < 0.05 else value
        for name, value in fields.items()
        if rng.random() < 0.9
    }


def _generate_log_line(rng: random.Random) -> str:
    stack_traces = [
        "a.Outer: x\n\tat A.a\nCaused by: b.Middle: disk: full.\n\tat B.b\nCaused by: c.Root",
        "Caused by: b.Bare\r\nCaused by: c.Root: gone",
        "a.Outer: not Caused by: here\n\tCaused by: d.Suppressed: no",
        "a.Outer\rCaused by: e.SameLine: no",
        "a.Outer\nCaused by: : nameless\u2028more",
        "a.Outer\nCaused by: ",
    ]
    end_reason = {
        "Reason": rng.choice(
            REASONS
            + [
                "ExecutorLostFailure",
                "TaskCommitDenied",
                "TaskResultLost",
                "FetchFailed",
            ]
        ),
        "Class Name": rng.choice(["a.Outer", "a.outer", ""]),
        "Description": rng.choice(MESSAGES),
        "Full Stack Trace": rng.choice(stack_traces),
        "Kill Reason": rng.choice(MESSAGES),
        "Block Manager Address": _drop_or_null_fields(
            rng, {"Executor ID": rng.choice(["", "7"]), "Host": rng.choice(HOSTS)}
        ),
    }
    metrics = {
        "Input Metrics": _drop_or_null_fields(
            rng, {"Bytes Read": rng.choice(VOLUMES), "Records Read": 3}
        ),
        "Output Metrics": _drop_or_null_fields(
            rng, {"Bytes Written": rng.choice(VOLUMES), "Records Written": 2}
        ),
    }
    event_types = ["TaskEnd"] * 6 + [
        "TaskStart",
        "ApplicationStart",
        "ApplicationEnd",
        "EnvironmentUpdate",
        "JobEnd",
    ]
    event = {
        "Event": f"SparkListener{rng.choice(event_types)}",
        "App Name": rng.choice(["b", "B", "😀", "ｚ"]),
        "Timestamp": _random_boundary_timestamp(rng),
        "Spark Properties": _drop_or_null_fields(
            rng, {"spark.driver.host": rng.choice(HOSTS)}
        ),
        "Task Info": _drop_or_null_fields(
            rng, {"Task ID": rng.randrange(12), "Host": rng.choice(HOSTS)}
        ),
        "Task End Reason": _drop_or_null_fields(rng, end_reason),
        "Task Metrics": _drop_or_null_fields(rng, metrics),
        "Extra": [{"Event": "SparkListenerTaskEnd"}],
    }
    line = json.dumps(_drop_or_null_fields(rng, event), ensure_ascii=rng.random() < 0.5)
    malformed_lines = [
        line[:-1],
        f"{line} x",
        f"[{line}]",
        line + line,
        rng.choice(INVALID_JSON_OBJECTS),
    ]
    return rng.choice(
        [line] * 60 + [f" {line}\r", line.replace("E", "\\u0045")] + malformed_lines
    )


def _generate_event_log_lines(rng: random.Random) -> list[dict]:
    paths = [
        f"eventlog_v2_{app}/events_{file_index}_{app}"
        for app in sorted(set(APPS))
        for file_index in (1, 2, 4)
    ]
    paths = [path for path in paths if rng.random() < 0.6]
    paths += [
        "eventlog_v2_hot/events_0_hot",
        "eventlog_v2_hot/events_2_again",
        "eventlog_v2_plain/notes",
    ]
    paths += [
        "other/events_1_x",
        "old_eventlog_v2_x/events_1_x",
        "eventlog_v2_no-folder",
    ]
    rows = [
        {"log_path": path, "line_no": i + 1, "line": _generate_log_line(rng)}
        for path in paths
        for i in range(rng.choice([1, 8, 30]))
    ]
    return rows + [
        {
            "log_path": "eventlog_v2_unreadable/events_1_unreadable",
            "line_no": 1,
            "line": "{",
        }
    ]


def _generate_metric_updates(rng: random.Random) -> list[dict]:
    return [
        {
            "app_id": app_id,
            "seq": seq,
            "kind": rng.choice(["counter", "counter", "gauge", "Counter"]),
            "key": rng.choice(
                ["a.x", "a.x", "a.X", "a.x ", "a.", "b", "", ".b", "b.😀"]
            ),
            "value": rng.choice([-3, 0, 1, 2**40]),
            "sent_ms": _random_boundary_timestamp(rng),
        }
        for app_id, num_updates in (("hot", 200), ("app-1", 40), ("App-1", 10))
        for seq in range(num_updates)
    ]


def _generate_feed_lines(rng: random.Random) -> list[dict]:
    literals = {
        "id": ["1", "7", "-0", "9223372036854775807"] * 4
        + ["9223372036854775808", "1.0", "1e2", '"7"', "null"],
        "name": [
            '" x "',
            '""',
            '"\'a"',
            r'"\"\\"',
            r'"\u00e9"',
            '"{}"',
            '"true"',
            "null",
        ]
        * 2
        + ["1", "{}", "[]"],
        "amount": [
            "1",
            "0.1",
            "-1E-3",
            "1e300",
            "123456789012345678901234567890",
            "null",
        ]
        * 2
        + ['"1"', "true"],
        "day": ['"2024-02-29"', '"0001-01-01"', '"1582-10-10"', "null"] * 4
        + [
            '"2025-02-29"',
            '"2025-3-1"',
            r'"2025-03-01\n"',
            '"2025-03-01T00"',
            '"0000-01-01"',
            "20250301",
        ],
        "ID": ['"other"'],
        "count": ["1", "-5", "null"],
        "flag": ["true", "false"],
        "list": ["[]", '[1,"a"]', "null"],
        "point": ["{}", '{"x":1,"x":2}'],
        "never": ["null"],
        "": ["1", "2.5"],
        "a.b é": ['"2025-01-01"'],
    }
    lines = INVALID_JSON_OBJECTS + [
        "{}",
        ' {"id":1}\t',
        '{"id":1,"count":1,"count":2}',
        r'{"\u0069d":5}',
    ]
    for _ in range(200):
        fields = [
            f'"{name}" : {rng.choice(values)}'
            for name, values in literals.items()
            if rng.random() < 0.85
        ]
        lines.append("{" + ",".join(fields) + "}")
    return [
        {
            "line_id": line_id,
            "file_name": rng.choice(["drop/a", "drop/B", "drop/😀", "drop/ｚ"]),
            "line": line,
        }
        for line_id, line in enumerate(lines)
    ]


def _generate_feed_records(rng: random.Random) -> list[dict]:
    # Includes a time in the test time zone's DST gap and a date skipped by the Julian-Gregorian cutover.
    timestamps = [
        (2025, 3, 1, 0, 0, 0, 1),
        (2025, 9, 28, 3),
        (1582, 10, 10),
        (1, 1, 1),
        (9999, 12, 31, 23, 59, 59, 999999),
    ]
    return [
        {
            "row_id": row_id,
            "record_id": rng.choice(
                [None, 1, 1, 1, rng.randrange(40), rng.randrange(40)]
            ),
            "delivery_day": datetime.date(2025, 3, rng.choice([1, 2, 2, 2, 5, 6, 9])),
            "updated_at": rng.choice(
                [None, *(datetime.datetime(*parts) for parts in timestamps)]
            ),
            "name": rng.choice(TEXTS),
            "amount": rng.choice(
                [
                    None,
                    Decimal("0.00"),
                    Decimal("-0.01"),
                    Decimal("9999999999999999.99"),
                ]
            ),
            "score": rng.choice(
                [None, 0.1, 5e-324, float("nan"), float("inf"), float("-inf")]
            ),
            "active": rng.choice([None, True, False]),
            "raw": rng.choice([None, b"", b"\x00\xff"]),
            "tags": rng.choice([None, [], [None], ["b", "", "a"]]),
            "attrs": rng.choice(
                [None, {}, {"k": None}, {"😀": "1", "ｚ": "2", "": "", "K": "3"}]
            ),
            "point": rng.choice(
                [None, {"x": None, "y": None}, {"x": -(2**31), "y": None}]
            ),
            "note": rng.choice(TEXTS),
        }
        for row_id in range(150)
    ]
