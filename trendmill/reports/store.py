"""Store published reports and query them with SQL."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmill.concurrency import run_concurrently
from trendmill.reports.catalog import TOP_CATEGORIES, TOP_CHANNELS
from trendmill.reports.documents import POSITION_TYPE, DocumentFiles, parse_entries
from trendmill.sinks.tables import AppendTable, KeyedTable
from trendmill.sources.scratch import materialize

_HEADER_SCHEMA = (
    "id string, name string, sections array<string>, members map<string, string>"
)
_STORED_ENTRY_SCHEMA = f"section string, position {POSITION_TYPE}, text string"

APPEARANCES_SQL = f"""
    SELECT CASE report_id
               WHEN '{TOP_CHANNELS.id}' THEN 'channel'
               WHEN '{TOP_CATEGORIES.id}' THEN 'category'
               ELSE 'video'
           END AS entity_kind,
           entity,
           count(*) AS entries,
           count(DISTINCT report_id, section) AS lists,
           min(place) AS best_place,
           array_join(sort_array(collect_set(report_id)), ',') AS report_ids
    FROM report_entries
    GROUP BY entity_kind, entity
"""


class ReportStore:
    """Stores the current edition of each document as one header row per id and one row per entry.

    Headers and entries share a table so that a single commit replaces a document atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.documents = KeyedTable(
            spark,
            f"{path}/documents",
            f"{_HEADER_SCHEMA}, {_STORED_ENTRY_SCHEMA}",
            keys=["id"],
        )
        self.rejected = AppendTable(
            spark, f"{path}/rejected", "edition string, file string, problem string"
        )

    def publish(self, folder: str, edition: str) -> None:
        """Load the JSON reports in ``folder`` into the store, preserving all members and fields.

        Documents are upserted by id in a single commit, and an already published edition is
        skipped. If several files share an id, the last in path order is kept. The duplicates, and
        files without an id, are recorded in the ``rejected`` table.
        """
        if self.documents.has(edition) and self.rejected.has(edition):
            return
        files = DocumentFiles(self.spark, folder)
        rejection_reason = (
            F.when(F.col("sections").isNull(), "not a JSON object")
            .when(F.coalesce("id", F.lit("")) == "", "no id")
            .when(
                F.col("file") < F.max("file").over(Window.partitionBy("id")),
                "repeated id",
            )
        )
        outlines_df = materialize(
            files.outlines().withColumn("problem", rejection_reason), "outlines"
        )
        valid_df = outlines_df.filter(F.col("problem").isNull())
        rejected_df = outlines_df.filter(F.col("problem").isNotNull()).withColumn(
            "edition", F.lit(edition)
        )
        headers_df = valid_df.select(
            "id", "name", F.map_keys("sections").alias("sections"), "members"
        )
        documents_df = headers_df.unionByName(
            files.entries(valid_df), allowMissingColumns=True
        )
        run_concurrently(
            self.spark,
            lambda: self.documents.upsert(documents_df, edition),
            lambda: self.rejected.append(rejected_df, edition),
        )

    def headers(self, before: str | None = None) -> DataFrame:
        """Return one row per document with its section names, current or ``before`` an edition."""
        headers_df = self.documents.read(before).filter(F.col("section").isNull())
        return headers_df.select("id", "name", "sections", "members")

    def entries(self, before: str | None = None) -> DataFrame:
        """Return entries in long format, current or ``before`` an edition; see ``parse_entries``."""
        return parse_entries(
            self.documents.read(before).filter(F.col("section").isNotNull())
        )

    def sql(self, statement: str) -> DataFrame:
        """Run SQL over the views ``report_documents`` (the headers) and ``report_entries``."""
        self.headers().createOrReplaceTempView("report_documents")
        self.entries().createOrReplaceTempView("report_entries")
        return self.spark.sql(statement)

    def changes_since(self, edition: str) -> DataFrame:
        """Count each current section's entries, its entries before ``edition`` and its new entries.

        An entry is new if its entity was not previously listed for the same group.
        """
        section_keys = ["report_id", "section"]
        current_col = F.col("now")
        previous_col = F.col("earlier")
        counts_df = (
            self.entries()
            .withColumn("now", F.lit(True))
            .union(self.entries(before=edition).withColumn("now", F.lit(False)))
            .groupBy(*section_keys, "group_key", "entity")
            .agg(
                F.count_if(current_col).alias("now"),
                F.count_if(~current_col).alias("earlier"),
            )
            .groupBy(*section_keys)
            .agg(
                F.sum(current_col).alias("entries"),
                F.sum(previous_col).alias("previous_entries"),
                F.sum(F.when(previous_col == 0, current_col)).alias("new_entries"),
            )
        )
        sections_df = (
            self.headers()
            .select("id", F.explode("sections"), "name")
            .toDF(*section_keys, "name")
        )
        return sections_df.join(counts_df, section_keys, "left").fillna(0)
