"""Build ranked list entries from typed readings.

The feed is reduced to a single snapshot regardless of how many reports are requested: the overall
snapshot is a flagged subset of the yearly one. Each row is then exploded into one *candidate* per
eligible list, so that all lists are ranked together. Category titles are joined only to the final
entries.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.dates import month_label, year_and_month
from trendmill.functions.metrics import engagement_metrics
from trendmill.operators.lookup import with_category
from trendmill.operators.ranking import first_n, prefilter_top_candidates, top_ranked
from trendmill.operators.rollups import rollup
from trendmill.operators.snapshots import latest_readings
from trendmill.reports.catalog import REPORTS, Report, Section, Source
from trendmill.sources.scratch import materialize

_GROUP_KEYS = ("list_no", "group_key")
_SORT_KEYS = ("score", "tie_break")
_ROLLUP_KEYS = {Source.CHANNELS: "channel_title", Source.CATEGORIES: "category_id"}


class _RankedList(NamedTuple):
    number: int
    report: Report
    section: Section


def _build_ranked_lists(reports: Sequence[Report]) -> list[_RankedList]:
    sections = [(report, section) for report in reports for section in report.sections]
    return [_RankedList(list_no, *section) for list_no, section in enumerate(sections)]


def _list_filter_sql(list_specs: Sequence[_RankedList]) -> str:
    return f"list_no IN ({', '.join(str(spec.number) for spec in list_specs)})"


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _candidate_sql(list_no: int, report: Report, section: Section) -> str:
    """Build the SQL struct for one list's candidate. Both sort keys rank descending, nulls last."""
    score = f"double({section.metric})"
    # A double cannot represent every 64-bit total, so by default the exact value breaks ties.
    tie_break = f"bigint({section.then or section.metric})"
    if section.ascending:
        score = f"coalesce(-{score}, double('infinity'))"
    conditions = ["latest" if report.source is Source.VIDEOS else "true"]
    if section.unless:
        conditions.append(f"NOT {section.unless}")
    if section.minimum is not None:
        conditions.append(f"{section.metric} >= {section.minimum}D")
    return (
        f"struct({list_no} AS list_no, string({report.within or 'NULL'}) AS group_key, "
        f"{score} AS score, {tie_break} AS tie_break, {' AND '.join(conditions)} AS takes_part)"
    )


def _build_candidates(df: DataFrame, list_specs: Sequence[_RankedList]) -> DataFrame:
    """Explode each row into one candidate per eligible list. Lists must share an entity type."""
    candidates_sql = ", ".join(_candidate_sql(*spec) for spec in list_specs)
    entity_sql = f"{list_specs[0].report.entity} AS entity"
    return df.selectExpr("*", entity_sql, f"inline(array({candidates_sql}))").filter(
        "takes_part"
    )


def _with_list_labels(
    ranked_df: DataFrame, list_specs: Sequence[_RankedList]
) -> DataFrame:
    """Add the ``report_id`` and ``section`` columns corresponding to ``list_no``."""
    labels = {
        "report_id": [spec.report.id for spec in list_specs],
        "section": [spec.section.name for spec in list_specs],
    }
    arrays = {name: ", ".join(map(repr, values)) for name, values in labels.items()}
    return ranked_df.selectExpr(
        "*", *(f"array({items})[list_no] AS {name}" for name, items in arrays.items())
    )


def rank_groups(df: DataFrame, report: Report, per: Sequence[str]) -> DataFrame:
    """Return a grouped report's top rows for each list, group key and ``per`` column combination.

    Adds ``report_id``, ``section`` and ``place``. ``df`` is scanned twice.
    """
    list_specs = _build_ranked_lists([report])
    group_keys = [*_GROUP_KEYS, *per]
    candidates_df = prefilter_top_candidates(
        _build_candidates(df, list_specs), "score", group_keys
    )
    return _with_list_labels(
        top_ranked(candidates_df, _SORT_KEYS, group_keys), list_specs
    )


def section_metric(sections: Sequence[Section]) -> Column:
    """Return each entry's ranking metric, selected by its ``section`` column."""
    metrics = {section.name: section.metric for section in sections}
    cases = " ".join(f"WHEN '{name}' THEN {metric}" for name, metric in metrics.items())
    return F.expr(f"CASE section {cases} END")


def _iter_candidates_by_entity(
    readings: DataFrame, list_specs: Sequence[_RankedList], distinct: bool
) -> Iterator[tuple[DataFrame, list[_RankedList]]]:
    """Yield the candidates and their list specs per entity type: video, channel and category."""
    sources = {spec.report.source for spec in list_specs}
    grain = "year" if Source.VIDEO_YEARS in sources else "overall"
    flag_grains = {"latest": "overall"} if sources - {Source.VIDEO_YEARS} else {}
    snapshot_df = latest_readings(readings, grain, flag_grains)
    if distinct:
        snapshot_df = snapshot_df.distinct()
    is_reused = grain == "year" or len(sources) > 1
    if is_reused:
        snapshot_df = materialize(snapshot_df, "snapshot")

    if video_specs := [
        spec for spec in list_specs if spec.report.source not in _ROLLUP_KEYS
    ]:
        derived_cols = {
            **engagement_metrics(),
            **year_and_month(),
            "trending_month": month_label(),
        }
        candidates_df = _build_candidates(
            snapshot_df.withColumns(derived_cols), video_specs
        )
        yield (
            prefilter_top_candidates(candidates_df, "score", _GROUP_KEYS)
            if is_reused
            else candidates_df
        ), video_specs
    for source, key in _ROLLUP_KEYS.items():
        if rollup_specs := [
            spec for spec in list_specs if spec.report.source is source
        ]:
            yield _build_candidates(
                rollup(snapshot_df.filter("latest"), [key]), rollup_specs
            ), rollup_specs


def _select_top_candidates(
    readings: DataFrame, list_specs: Sequence[_RankedList], distinct: bool
) -> DataFrame:
    """Return the top candidates with ``place``. Grouped lists keep ties; others are truncated."""
    ranked_dfs, ungrouped_dfs = [], []
    for candidates_df, entity_specs in _iter_candidates_by_entity(
        readings, list_specs, distinct
    ):
        if grouped_specs := [spec for spec in entity_specs if spec.report.within]:
            ranked_dfs.append(
                top_ranked(
                    candidates_df.filter(_list_filter_sql(grouped_specs)),
                    _SORT_KEYS,
                    _GROUP_KEYS,
                )
            )
        if ungrouped_specs := [spec for spec in entity_specs if not spec.report.within]:
            ungrouped_dfs.append(
                candidates_df.filter(_list_filter_sql(ungrouped_specs))
            )
    if ungrouped_dfs:
        order_by = [*map(F.desc_nulls_last, _SORT_KEYS), F.asc_nulls_first("entity")]
        ranked_dfs.append(
            first_n(
                _union(ungrouped_dfs),
                order_by,
                ["list_no"] if len(list_specs) > 1 else [],
            )
        )
    return _with_list_labels(_union(ranked_dfs), list_specs)


def _project_entries(
    ranked_df: DataFrame, list_specs: Sequence[_RankedList]
) -> DataFrame:
    """Select the output columns, nulling those that a row's report and section do not use."""
    select_exprs = []
    for name in ranked_df.columns:
        matching_specs = [
            spec
            for spec in list_specs
            if name in (*spec.report.fields, spec.section.metric)
        ]
        if len(matching_specs) == len(list_specs):
            select_exprs.append(name)
        elif matching_specs:
            select_exprs.append(
                f"if({_list_filter_sql(matching_specs)}, {name}, NULL) AS {name}"
            )
    return ranked_df.selectExpr(
        "report_id", "section", "group_key", "place", *select_exprs
    )


def ranked_entries(
    readings: DataFrame,
    lookup: DataFrame | None,
    reports: Sequence[Report] = REPORTS,
    distinct: bool = False,
) -> DataFrame:
    """Return the ranked entries of all ``reports`` as a materialized DataFrame.

    Columns are ``report_id``, ``section``, ``group_key``, ``place`` and the union of the reports'
    fields and metrics; columns that do not apply to an entry are null. ``lookup`` is required only
    for reports that include a category.

    With ``distinct``, duplicate readings count once. Deduplicating the snapshot gives the same
    result as deduplicating the feed while shuffling far less data.
    """
    list_specs = _build_ranked_lists(reports)
    entries_df = _project_entries(
        _select_top_candidates(readings, list_specs, distinct), list_specs
    )
    if any("category" in report.fields for report in reports):
        entries_df = with_category(entries_df, lookup)
    return materialize(entries_df, "entries")
