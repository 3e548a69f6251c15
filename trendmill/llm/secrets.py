"""Incremental secret scanning across all revisions of all files.

Each text is a *blob* identified by its SHA-256, and each rule is versioned by a hash of its
definition. The ledger records which rule versions have run on each blob, so nothing is rescanned.
It stores the offsets of findings, never the secrets themselves. All processing uses DataFrame
expressions that run in the JVM.
"""

import hashlib
import operator
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmill.llm import frames
from trendmill.operators.joins import broadcast_if_small
from trendmill.sinks.tables import AppendTable
from trendmill.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """Detection rule based on a Java regex, which must never match the empty string.

    Capture group ``group`` holds the secret and must end the match. Leftmost non-overlapping
    matches are reported if the secret has at least ``min_length`` characters. Optional ``hints``
    act as a prefilter: texts containing none of them are skipped, so every match must contain one.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hints: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        hints=(":", "="),
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", hints=("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Credentials with a published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)",
        group=1,
        min_length=32,
        hints=("PRIVATE KEY",),
    ),
    SecretRule("forge_token", r"gh[oprsu]_[A-Za-z0-9]{36,}", hints=("_",)),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", hints=("xox",)),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", hints=(".eyJ",)
    ),
    SecretRule(
        "url_password", r"://[^\s/:@]+:([^\s/@\[\]]+)(?=@)", group=1, hints=("://",)
    ),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES

_FINDING_TYPE = "struct<version: string, start: long, end: long, secret_from: long, secret_to: long>"
_LEDGER_SCHEMA = f"blob binary, versions array<string>, found array<{_FINDING_TYPE}>"
_BLOB_ROW_BYTES = 160


class SecretLedger:
    """Append-only table of scan results at ``path``, written with one atomic commit per scan.

    Input rows only need a ``text`` column; paths, revisions and ids get no special handling. Texts
    are never truncated, and null is treated as empty. Duplicates are scanned once and get identical
    results. Empty input produces empty output and leaves the ledger unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("give at least one rule, and each its own kind")
        self.rules = list(rules)
        self.table = AppendTable(spark, path, _LEDGER_SCHEMA)
        self._versions = F.lit([rule.version for rule in rules])

    def update(self, files: DataFrame) -> int:
        """Scan and record new (blob, rule version) pairs, and return their count."""
        blobs = files.select(frames.text_digest().alias("blob"), "text")
        seen = (
            self.table.read()
            .groupBy("blob")
            .agg(_collect_flattened("versions").alias("seen"))
        )
        missing_versions = F.coalesce(
            F.array_except(self._versions, "seen"), self._versions
        )
        pending = materialize(
            blobs.select("blob")
            .distinct()
            .join(seen, "blob", "left")
            .select("blob", missing_versions.alias("versions"))
            .filter(F.size("versions") > 0),
            "unseen-blobs",
        )
        n_pairs = pending.agg(F.sum(F.size("versions"))).first()[0] or 0
        if n_pairs:
            if self.table.version():
                pending_keys = broadcast_if_small(
                    pending.select("blob"), _BLOB_ROW_BYTES
                )
                blobs = blobs.join(pending_keys, "blob", "left_semi")
            findings = self._search(
                blobs.dropDuplicates(["blob"]).join(pending, "blob")
            )
            # Partitions are sized for full texts; rebalance so small files don't slow later scans.
            entries = pending.join(findings, "blob", "left").hint("rebalance")
            self.table.append(entries, f"scan-{self.table.version()}")
        return n_pairs

    def scan(self, files: DataFrame) -> DataFrame:
        """Add ``findings``: each match's ``kind`` and its ``start`` and ``end`` in code points.

        Findings are sorted by start offset, then by rule order. Findings from rule versions that
        are no longer configured are excluded.
        """
        self.update(files)
        rank = F.array_position(self._versions, F.col("version")).cast("int")
        kind = F.element_at(F.lit([rule.kind for rule in self.rules]), rank)
        ordered = F.array_sort(
            F.collect_list(F.struct("start", rank, kind.alias("kind"), "end"))
        )
        findings = F.transform(
            ordered,
            lambda x: F.struct(
                *(x[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )
        findings_by_blob = (
            self._findings().groupBy("blob").agg(findings.alias("findings"))
        )
        scanned = frames.join_null_safe(
            files, findings_by_blob, {"blob": frames.text_digest()}
        )
        return scanned.withColumn("findings", F.coalesce("findings", F.array()))

    def redact(self, files: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace each secret with ``mask``, merging overlapping or adjacent secrets.

        All rows and columns are preserved. Texts without findings, including nulls, are unchanged.
        """
        self.update(files)
        gaps_col = frames.temp_column_name()
        gaps = materialize(
            _find_non_secret_ranges(self._findings()).toDF("blob", gaps_col),
            "secret-gaps",
        )
        gaps = broadcast_if_small(gaps, _BLOB_ROW_BYTES + 32 * F.size(gaps_col))

        def mask_secrets(data: Column) -> Column:
            def extract_gap(gap: Column) -> Column:
                end = F.coalesce(gap["end"], F.length(data))
                return F.substring(data, gap["start"] + 1, end - gap["start"]).cast(
                    "string"
                )

            return F.array_join(F.transform(gaps_col, extract_gap), mask)

        # Use a single-element array so that Spark casts each text to binary only once.
        redacted = F.transform(F.array(F.col("text").cast("binary")), mask_secrets)[0]
        joined = frames.join_null_safe(files, gaps, {"blob": frames.text_digest()})
        return frames.replace_text(joined, F.col(gaps_col).isNotNull(), redacted).drop(
            gaps_col
        )

    def _findings(self) -> DataFrame:
        findings = self.table.read().select("blob", F.inline("found"))
        return findings.filter(F.array_contains(self._versions, F.col("version")))

    def _search(self, blobs: DataFrame) -> DataFrame:
        """Run each blob's pending rule ``versions``, computing offsets from cumulative lengths."""
        rule_matches = F.array(*(_match_and_gap_lengths(rule) for rule in self.rules))
        matches = blobs.select("blob", F.inline(F.array_compact(rule_matches))).select(
            "blob",
            "version",
            "min_length",
            F.posexplode("matches").alias("number", "match"),
        )
        cumulative_window = Window.partitionBy("blob", "version").orderBy("number")
        end = F.sum("match.advance").over(cumulative_window)
        end_byte = F.sum("match.advance_bytes").over(cumulative_window)
        finding = F.struct(
            "version",
            (end - F.col("match.length")).alias("start"),
            end.alias("end"),
            (end_byte - F.col("match.secret_bytes")).alias("secret_from"),
            end_byte.alias("secret_to"),
        )
        return (
            matches.withColumn("finding", finding)
            .filter(F.col("match.secret_length") >= F.col("min_length"))
            .groupBy("blob")
            .agg(F.collect_list("finding").alias("found"))
        )


def _collect_flattened(array_col: str) -> Column:
    return F.flatten(F.collect_list(array_col))


def _match_and_gap_lengths(rule: SecretRule) -> Column:
    """Return a rule's match and gap lengths, or null if it is skipped or has no matches."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
        F.split(text, pattern).alias("before"),
    )

    def compute_lengths(match: Column) -> Column:
        consumed = F.concat(match["before"], match["whole"])
        return F.struct(
            F.length(consumed).alias("advance"),
            F.octet_length(consumed).alias("advance_bytes"),
            F.length(match["whole"]).alias("length"),
            F.length(match["secret"]).alias("secret_length"),
            F.octet_length(match["secret"]).alias("secret_bytes"),
        )

    passes_prefilter = reduce(
        operator.or_, map(text.contains, rule.hints), F.lit(not rule.hints)
    )
    return F.when(
        F.array_contains("versions", rule.version)
        & passes_prefilter
        & text.rlike(rule.pattern),
        F.struct(
            F.lit(rule.version).alias("version"),
            F.lit(rule.min_length).alias("min_length"),
            F.transform(matches, compute_lengths).alias("matches"),
        ),
    )


def _find_non_secret_ranges(findings: DataFrame) -> DataFrame:
    """Return each blob's sorted non-secret byte ranges. The last range has a null end."""
    preceding_window = (
        Window.partitionBy("blob")
        .orderBy("secret_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def make_gap(start: Column, end: Column) -> Column:
        return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    prev_end = F.col("reach")
    secret_from = F.col("secret_from")
    has_gap = prev_end.isNull() | (prev_end < secret_from)
    gaps = F.collect_list(
        F.when(has_gap, make_gap(F.coalesce(prev_end, F.lit(0)), secret_from))
    )
    return (
        findings.withColumn("reach", F.max("secret_to").over(preceding_window))
        .groupBy("blob")
        .agg(
            F.array_append(
                F.array_sort(gaps), make_gap(F.max("secret_to"), F.lit(None))
            )
        )
    )
