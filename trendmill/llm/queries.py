"""Predefined jobs that each apply one operator to the full tables in a corpus directory.

Every job takes ``(spark, data_dir)``. Large values are returned as SHA-256 digests so that runs
can be compared row by row; call the operators directly for the full texts, ids and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.llm import byte_bpe, secrets
from trendmill.llm.decontamination import find_contamination
from trendmill.llm.language import LanguageModel
from trendmill.llm.minhash import MinHash
from trendmill.llm.near_duplicates import find_near_duplicate_groups
from trendmill.llm.neighbours import find_nearest_neighbours
from trendmill.llm.quality import QualityModel
from trendmill.llm.repeated_spans import remove_repeated_spans
from trendmill.llm.tables import (
    read_repartitioned_documents,
    read_table,
    read_vocabulary,
)
from trendmill.llm.toxicity import ToxicityModel
from trendmill.sources.scratch import scratch_path

# Ordinal grades derived from a document's `quality` and `toxic` labels.
JUNK, WELL_FORMED, WELL_FORMED_AND_CIVIL = range(3)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on word bigrams."""
    docs = read_repartitioned_documents(spark, data_dir)
    groups = find_near_duplicate_groups(docs, MinHash(shingle_words=2, threshold=0.8))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read_repartitioned_documents(spark, data_dir)
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(F.array_sort(F.col("items").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and its probability of ``WELL_FORMED`` or higher.

    Ratings for one fifth of the documents are held out for evaluation.
    """
    held_out = _in_fold(0, of=5)
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") == 1) & (F.col("toxic") == 1), WELL_FORMED)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), WELL_FORMED_AND_CIVIL)
    )
    ratings = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .withColumn("grade", grade)
    )
    model = QualityModel.fit(read_table(spark, data_dir, "documents"), ratings)
    graded = model.grade(
        read_repartitioned_documents(spark, data_dir), min_grade=WELL_FORMED
    )
    return graded.select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        "keep",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using three quarters of the documents for training."""
    held_out = _in_fold(2, of=4)
    model = LanguageModel.fit(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = model.identify(read_repartitioned_documents(spark, data_dir))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-sentence spans that occur earlier in the corpus from each document."""
    return remove_repeated_spans(read_repartitioned_documents(spark, data_dir)).select(
        "doc_id",
        F.col("deduplicated_text").alias("text"),
        "n_sentences",
        "n_removed",
        "removed_spans",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest for the generic rules."""
    ledger = secrets.SecretLedger(spark, scratch_path(spark, "secret-ledger"))
    kinds = [rule.kind for rule in secrets.GENERIC_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(
            "findings", lambda finding: finding["kind"].isin(*selected_kinds)
        )

    def format_findings(findings: Column) -> Column:
        return F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        _digest(format_findings(filter_by_kind(*kinds)), ",").alias("base_sha256"),
        F.array_join(format_findings(F.col("findings")), ",").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict toxicity scores and toxic spans, using two thirds of the labels for training."""
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)
    scored = model.score(read_repartitioned_documents(spark, data_dir))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "spans"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = read_repartitioned_documents(spark, data_dir)
    return byte_bpe.encode(docs, read_vocabulary(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        _digest(F.col("token_ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _digest(strings: Column, separator: str) -> Column:
    return F.sha2(F.array_join(strings, separator), 256)
