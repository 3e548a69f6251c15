"""Read and write JSON reports: ``{"id": ..., "name": ..., "<section>": [<entry>, ...], ...}``.

Ties make a section's size unbounded: a million duplicates of the top reading all rank first.
Sections are therefore never collected into a single row. Each document is one standard JSON file
with one entry per line::

    {"id": "top3Videos", "name": "..."
    ,"avg_daily_views":[
    <tab> {"place":1,...}
    <tab>,{"place":2,...}
    ]
    ,"comment_view_ratio":[
    <tab><tab> {"place":1,...}
    ]
    }

The number of leading tabs encodes the section number, so each entry line can be parsed on its own.
On write, tasks produce sorted part files that are then streamed into one file. On read, the file is
split again: entry lines are parsed in parallel, and the few others form the document's *outline*.
"""

import json
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from trendmill.functions.dates import month_label
from trendmill.operators.joins import join_selected_keys
from trendmill.operators.rollups import TOTAL_COLUMNS
from trendmill.reports.catalog import REPORTS, Report
from trendmill.reports.lists import section_metric
from trendmill.schemas import ENRICHED_READING_SCHEMA
from trendmill.sources.files import Location, escape_glob
from trendmill.sources.scratch import materialize

_RATIO_FIELDS = (
    "like_dislike_ratio",
    "avg_daily_views",
    "comment_view_ratio",
    "like_view_ratio",
)
_ENTRY_FIELDS = [
    *ENRICHED_READING_SCHEMA,
    *(StructField(name, IntegerType()) for name in ("place", "year", "month")),
    *(StructField(name, LongType()) for name in ("user_interaction", *TOTAL_COLUMNS)),
    *(StructField(name, DoubleType()) for name in _RATIO_FIELDS),
]
# Union of the entry fields of all reports, sorted alphabetically as in the documents.
ENTRY_SCHEMA = StructType(sorted(_ENTRY_FIELDS, key=lambda field: field.name))
# Sort key of a line within its file: its split's byte offset and a monotonically increasing id.
POSITION_TYPE = "struct<split: bigint, line: bigint>"


def _case_by_report(
    reports: Sequence[Report], get_expr: Callable[[Report], str | None]
) -> Column:
    """Build a CASE expression on ``report_id`` with one SQL expression per report."""
    cases = " ".join(
        f"WHEN '{report.id}' THEN {get_expr(report) or 'NULL'}" for report in reports
    )
    return F.expr(f"CASE report_id {cases} END")


def find_missing_reports(
    spark: SparkSession, folder: str, reports: Sequence[Report]
) -> list[Report]:
    """Return the reports that do not yet exist in ``folder``."""
    existing_names = Location(spark, folder).names()
    return [report for report in reports if report.folder not in existing_names]


def raise_if_reports_exist(
    spark: SparkSession, folder: str, reports: Sequence[Report]
) -> None:
    """Raise ``FileExistsError`` if any of the reports already exists in ``folder``."""
    missing = find_missing_reports(spark, folder, reports)
    if existing := [report.folder for report in reports if report not in missing]:
        raise FileExistsError(f"{folder} already holds {', '.join(existing)}")


def write_documents(entries: DataFrame, reports: Sequence[Report], folder: str) -> None:
    """Write materialized ``ranked_entries`` as one document per report, each in its own subfolder.

    Empty sections are written as empty arrays, and null fields are omitted. Documents are staged in
    a hidden folder and moved into place, so a report's folder is never partially written.
    Existing reports are never overwritten.
    """
    raise_if_reports_exist(entries.sparkSession, folder, reports)
    fields = F.struct(*(name for name in ENTRY_SCHEMA.names if name in entries.columns))
    entry_json = F.to_json(fields, {"timeZone": "UTC", "ignoreNullFields": "true"})
    # The last key avoids skew by letting any number of tied rows span several range partitions.
    sort_keys = ["report_id", "section", "group_key", "place", "line", "copy"]
    section_names = _case_by_report(
        reports, lambda r: f"array({', '.join(repr(s.name) for s in r.sections)})"
    )
    indent = F.repeat(
        F.lit("\t"), F.array_position(section_names, F.col("section")).cast("int")
    )
    lines = entries.withColumns(
        {
            "line": F.concat(indent, F.lit(","), entry_json),
            "copy": F.monotonically_increasing_id(),
        }
    )
    root = Location(entries.sparkSession, folder)
    with root.staging_folder() as staging:
        writer = lines.orderBy(*sort_keys).select("report_id", "section", "line").write
        writer.partitionBy("report_id", "section").text(
            f"{staging.uri}/lines", compression="none"
        )
        for report in reports:
            chunks = _iter_document_chunks(
                report, staging / f"lines/report_id={report.id}"
            )
            (staging / f"{report.folder}/{report.id}.json").concatenate(chunks)
            (staging / report.folder).move_to(root / report.folder)


def _iter_document_chunks(
    report: Report, lines_dir: Location
) -> Iterator[str | tuple[Location, int]]:
    yield json.dumps({"id": report.id, "name": report.name}).removesuffix("}") + "\n"
    for section_no, section in enumerate(report.sections, 1):
        yield f',"{section.name}":[\n'
        folder = lines_dir / f"section={section.name}"
        if part_files := sorted(folder.names(), key=len):
            # Replace the leading comma of the section's first entry with a space.
            yield from (
                "\t" * section_no + " ",
                (folder / part_files[0], section_no + 1),
            )
            yield from ((folder / name, 0) for name in part_files[1:])
        yield "]\n"
    yield "}\n"


class DocumentFiles:
    """Reader for the JSON files in the subfolders of ``folder``, with one document per file.

    A file without the entry-per-line layout, such as minified or pretty-printed JSON, is treated
    entirely as outline and parsed as a whole.
    """

    def __init__(self, spark: SparkSession, folder: str):
        line = F.col("value")
        tab_count = F.length(F.regexp_extract(line, r"^(\t++)[ ,]\{", 1))
        entry_json = F.when(
            (tab_count > 0) & line.endswith("}"), F.substr(line, tab_count + 2)
        )
        position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        self._lines = spark.read.text(f"{escape_glob(folder)}/[^_]*/*.json").select(
            F.col("_metadata.file_path").alias("file"),
            position.cast(POSITION_TYPE).alias("position"),
            line,
            tab_count.alias("section_no"),
            F.when(F.json_object_keys(entry_json).isNotNull(), entry_json).alias(
                "text"
            ),
        )

    def outlines(self) -> DataFrame:
        """Return one row per ``file`` with ``id``, ``name``, ``sections`` and other ``members``.

        ``sections`` maps each array's name to the JSON text of its inline entries (those not on
        their own line). The id is null if the file is not exactly one JSON object.
        """
        lines = F.sort_array(F.collect_list(F.struct("position", "value"))).alias(
            "lines"
        )
        json_array = F.format_string("[%s]", F.array_join("lines.value", "\n"))
        objects = F.from_json(json_array, "array<map<string, string>>")
        members = F.col("members")
        arrays = F.transform_values(
            members, lambda _, text: F.from_json(text, "array<string>")
        )
        sections = F.map_filter(arrays, lambda key, _: members[key].startswith("["))
        known_keys = F.concat(F.map_keys("sections"), F.lit(["id", "name"]))
        extra_members = F.map_filter(
            members, lambda key, _: ~F.array_contains(known_keys, key)
        )
        return (
            self._lines.filter(F.col("text").isNull())
            .groupBy("file")
            .agg(lines)
            .withColumn("members", F.when(F.size(objects) == 1, objects[0]))
            .withColumn(
                "sections", F.map_filter(sections, lambda _, texts: texts.isNotNull())
            )
            .select(
                "file",
                members["id"].alias("id"),
                members["name"].alias("name"),
                "sections",
                extra_members.alias("members"),
            )
        )

    def entries(self, outlines: DataFrame | None = None) -> DataFrame:
        """Return one row per entry with ``id``, ``section``, ``position`` and JSON ``text``.

        If ``outlines`` is given, only entries from those files are returned.
        """
        if outlines is None:
            outlines = materialize(self.outlines(), "outlines")
        section = F.coalesce(F.try_element_at("names", "section_no"), F.lit(""))
        line_entries = join_selected_keys(
            self._lines.filter(F.col("text").isNotNull()),
            outlines.select("file", "id", F.map_keys("sections").alias("names")),
            ["file"],
        ).select("id", section.alias("section"), "position", "text")
        outline_entries = (
            outlines.select("id", F.explode("sections").alias("section", "texts"))
            .select("id", "section", F.posexplode("texts").alias("line", "text"))
            .select(
                "id", "section", F.struct(F.lit(0), "line").cast(POSITION_TYPE), "text"
            )
        )
        return line_entries.union(outline_entries)


ENTRY_SUMMARY_COLUMNS = (
    "report_id",
    "section",
    "group_key",
    "place",
    "entity",
    "category",
    "metric",
)


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse entries into ``ENTRY_SUMMARY_COLUMNS``, an ``entry`` struct and the raw ``text``.

    ``entry`` holds the known fields. ``group_key`` is the category id or month that partitions the
    ranking, ``entity`` is the ranked video, channel or category, and ``metric`` is the value it was
    ranked by. ``category`` is the category title when ``group_key`` or ``entity`` is a category id.
    """
    fields = F.inline(F.array(F.from_json("text", ENTRY_SCHEMA)))
    parsed_entries = entries.select(
        F.col("id").alias("report_id"), "section", "text", fields
    )
    category_reports = [r for r in REPORTS if "category_id" in (r.within, r.entity)]
    sections = [section for report in REPORTS for section in report.sections]
    return parsed_entries.withColumn("trending_month", month_label()).select(
        "report_id",
        "section",
        _case_by_report(REPORTS, lambda report: report.within).alias("group_key"),
        "place",
        _case_by_report(REPORTS, lambda report: report.entity).alias("entity"),
        _case_by_report(category_reports, lambda _: "category").alias("category"),
        section_metric(sections).alias("metric"),
        F.expr(f"struct({', '.join(ENTRY_SCHEMA.names)}) AS entry"),
        "text",
    )
