"""Test data builders. All IDs, titles and malformed text are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from trendmill.operators.readings import parse_readings
from trendmill.schemas import COUNTERS, FEED_FIELDS, FLAGS
from trendmill.sources.tables import TABLE_SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)

LOOKUP = [
    {"category_id": "1", "category": "Sketches"},
    {"category_id": "2", "category": "Sketches"},
    {"category_id": "10", "category": "Tunes"},
    {"category_id": "11", "category": None},
    {"category_id": "99", "category": "Never Listed"},
]


def make_reading(video_id="a", day="2023-01-05", **fields) -> dict:
    """Build a raw reading with valid defaults. ``day`` is an ISO date string; other fields accept any type."""
    defaults = {
        "video_id": video_id,
        "trending_date": day and date.fromisoformat(day).strftime("%y.%d.%m"),
        "title": "A title",
        "channel_title": "A channel",
        "category_id": "1",
        "publish_time": "2023-01-01T10:00:00.000Z",
        "tags": "[none]",
        **dict(zip(COUNTERS, (1000, 50, 5, 10))),
        **dict.fromkeys(FLAGS, False),
    }
    return {k: None if v is None else str(v) for k, v in {**defaults, **fields}.items()}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def readings(spark, rows: list[dict]):
    return parse_readings(make_df(spark, "trending_feed", rows))


def append_parquet_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table in the data folder."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to the data folder and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_parquet_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def to_csv_text(rows: list[dict], header=FEED_FIELDS, line_terminator="\n") -> str:
    buffer = io.StringIO()
    lines = [header, *([row.get(name) for name in header] for row in rows)]
    csv.writer(buffer, lineterminator=line_terminator).writerows(lines)
    return buffer.getvalue()


def make_spool_file(file_id: int, name: str, content: str, hour: int = 0) -> dict:
    dropped_at = START + timedelta(hours=hour)
    return {
        "file_id": file_id,
        "file_name": name,
        "dropped_at": dropped_at,
        "content": content,
    }


def make_topic_record(
    offset: int, payload, topic="videos", partition=0, hour=0
) -> dict:
    return {
        "record_offset": offset,
        "topic": topic,
        "partition_no": partition,
        "sent_at": START + timedelta(hours=hour),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_edge_case_readings(count: int, seed: int) -> list[dict]:
    """Generate low-cardinality readings with frequent ties, conflicts and duplicates."""
    rng = random.Random(seed)

    def sample_value(typical_values, edge_cases):
        return rng.choice(typical_values if rng.random() < 0.88 else edge_cases)

    day_offsets = [
        *range(12),
        14,
        15,
        33,
        34,
        35,
        36,
        37,
        39,
        40,
        100,
        101,
        103,
        370,
        371,
        400,
    ]
    days = [
        (date(2022, 12, 26) + timedelta(n)).strftime("%y.%d.%m") for n in day_offsets
    ]
    tags = ["cat", '"Cat"', " dog ", '"Émile"', "émile", "кот", "two words", "🎈", "ﬁn"]
    tags += ['""', "[none]"]
    rows = []
    for _ in range(count):
        video_index = rng.randrange(70)
        rows.append(
            {
                "video_id": sample_value(
                    [f"v{video_index}"], [None, "", "#NAME?", "#name?", "V1", " v1"]
                ),
                "trending_date": sample_value(
                    days[video_index % 22 :][:6],
                    [None, "", "n/a", "23.30.02", "2023-01-05", "23.5.1"],
                ),
                "title": sample_value(
                    [f"T{video_index}"],
                    [None, "", 'Say "hi", \\ then\nleave', "🎈", "～"],
                ),
                "channel_title": sample_value(
                    [f"C{video_index % 23}"],
                    [
                        None,
                        "",
                        f"C{video_index % 29}",
                        f"c{video_index} ",
                        f"🎈{video_index % 3}",
                    ],
                ),
                "category_id": sample_value(
                    [["1", "2", "10"][video_index % 3]], [None, "", "01", "11", "7"]
                ),
                "publish_time": sample_value(
                    [
                        f"2022-12-{20 + video_index % 9}T{video_index % 3 * 11:02}:59:59.999Z"
                    ],
                    [None, "", "2023-02-30T00:00:00.000Z", "1969-12-31T23:30:00.500Z"],
                ),
                "tags": sample_value(
                    ["|".join(rng.choices(tags, k=5))],
                    [None, "", "[none]", f"t{video_index}"],
                ),
                "views": sample_value(
                    ["100", "200", "1000", "70000"], [None, "0", "-1", "2147483647"]
                ),
                **{
                    name: sample_value(
                        ["0", "1", "4", "40"],
                        [None, "n/a", " +05 ", "-4", "2147483647"],
                    )
                    for name in COUNTERS[1:]
                },
                **{
                    name: sample_value(["False"], [None, "True", " y", "0", "maybe"])
                    for name in FLAGS
                },
            }
        )
    rows += rng.choices(rows, k=count // 8)
    rng.shuffle(rows)
    return rows


def make_edge_case_files() -> list[dict]:
    rows = make_edge_case_readings(260, seed=3)
    reordered_header = ["extra", *reversed(FEED_FIELDS[1:]), "video_id", "views"]
    malformed_csv = (
        to_csv_text(rows[60:130]) + "too,few\n\n" + to_csv_text(rows[130:210])
    )
    lookup_header = ["category_id", "category"]
    lookup_updates_csv = "category,category_id\nOld,1\nNew,1\n,2\nNovel,7"
    return [
        make_spool_file(7, "videos_a.csv", to_csv_text(rows[:30]), hour=1),
        make_spool_file(
            3,
            "videos_b.csv",
            to_csv_text(rows[30:60], reordered_header, "\r\n"),
            hour=2,
        ),
        make_spool_file(
            20,
            "category_title.csv",
            to_csv_text(LOOKUP, lookup_header) + ",No id\n1,a,b\n",
            hour=2,
        ),
        make_spool_file(
            4, "videos_c.csv", malformed_csv + 'v1,"breaks off,\nhere', hour=3
        ),
        make_spool_file(5, "videos_.csv", "", hour=3),
        make_spool_file(6, "videos_d.csv", '"video_id,views\nv1,5\n', hour=4),
        make_spool_file(-8, "videos_a.csv", to_csv_text(rows[:30]), hour=5),
        make_spool_file(
            9,
            "videos_e.csv",
            to_csv_text(rows[210:], FEED_FIELDS[:9]).rstrip("\n"),
            hour=5,
        ),
        make_spool_file(19, "category_title.csv", lookup_updates_csv, hour=6),
        make_spool_file(10, "VIDEOS_F.CSV", to_csv_text(rows[:5]), hour=6),
        make_spool_file(11, "videos_g.csv.tmp", to_csv_text(rows[:5]), hour=7),
        make_spool_file(12, "old_videos_h.csv", to_csv_text(rows[:5]), hour=7),
        make_spool_file(13, "videos_i.csv", "\n\n" + to_csv_text([]), hour=8),
    ]


def make_edge_case_records() -> list[dict]:
    rng = random.Random(4)
    offsets = [*range(65_500, 65_600), *range(2**32 - 20, 2**32 + 20), -3, 2**50]
    records = []
    for partition in (0, 1):
        for offset, row in zip(
            rng.sample(offsets, 110), make_edge_case_readings(110, 5 + partition)
        ):
            truncated_json = json.dumps(row)[:-9]
            malformed_payloads = [
                None,
                "",
                truncated_json,
                "[1]",
                '{"views": 7, "tags": ["a", 1]}',
                "{}",
            ]
            payload = row if rng.random() < 0.85 else rng.choice(malformed_payloads)
            records.append(
                make_topic_record(
                    offset, payload, "videos", partition, rng.randrange(72)
                )
            )
    for offset in range(80):
        title = {
            "category_id": rng.choice(["1", "2", "10", None]),
            "category": f"Title {offset}",
        }
        records.append(
            make_topic_record(
                offset, title, "category_title", offset % 2, rng.randrange(3)
            )
        )
    for day, title in enumerate([None, "Back", "Back", None, "Back"]):
        category_update = {"category_id": "11", "category": title}
        records.append(
            make_topic_record(
                100 + day, category_update, "category_title", hour=24 * day + 23
            )
        )
    records.append(make_topic_record(0, {"alive": "yes"}, "heartbeat"))
    records.append(make_topic_record(0, make_reading(), "Videos"))
    records += rng.choices(records, k=60)
    rng.shuffle(records)
    return records


def make_edge_case_updates() -> list[dict]:
    rng = random.Random(2)
    rows = make_edge_case_readings(150, seed=2)
    rows += [
        make_reading(f"v{n}", "2024-03-01", channel_title="Buyer")
        for n in range(0, 70, 23)
    ]
    rows.append(make_reading("newcomer", "2024-05-01", views=None))
    return [
        {
            "update_id": update_id,
            "delivered_at": START + timedelta(rng.randrange(4)),
            **row,
        }
        for update_id, row in enumerate(rows)
    ]


def make_repairable_readings() -> list[dict]:
    """Build readings with valid values in nonstandard formats, plus similar but invalid values."""
    return [
        make_reading("r1", views="1,234,567", likes="12,480", category_id="010 "),
        make_reading(
            "r2", trending_date="2023-01-31", publish_time="2023-01-02 23:15:00"
        ),
        make_reading("r3", views="12,48"),
        make_reading("r4", views="2,147,483,648"),
        make_reading("r5", trending_date="2023-02-30"),
        make_reading("r6", category_id="00", likes="1,000"),
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    return {
        "trending_feed": make_edge_case_readings(700, seed=1)
        + make_repairable_readings(),
        "category_titles": LOOKUP,
        "feed_updates": make_edge_case_updates(),
        "spool_files": make_edge_case_files(),
        "topic_records": make_edge_case_records(),
    }
