"""Incremental secret scanning, with a ledger to avoid rescanning content with the same rule.

Each document version is a content-addressed blob, keyed by the hash of its text. The ledger records
the rule versions applied to each blob and their findings. A scan processes only the (blob, rule
version) pairs missing from the ledger, then joins the findings back to every path of each blob.
The implementation uses only Spark SQL expressions.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    flatten,
    inline,
    inline_outer,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from feedworks.functions.names import column, fingerprint
from feedworks.llm.corpus import digest, temp_column_name, text_or_empty
from feedworks.llm.expressions import nested_literal, let
from feedworks.runtime import materialize
from feedworks.sources.files import FileStore

_CHUNK_SIZE = 256
_LEDGER_SCHEMA = """blob binary, versions array<string>,
    findings array<struct<version: string, start: long, end: long>>"""


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The secret is the capture ``group``, which must end where the match ends; use a lookahead for
    trailing context. Matches whose secret is shorter than ``min_length`` are dropped. A finding
    spans the secret, or with ``whole_match`` also the leading context, such as a variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Fingerprint of all settings that affect findings, so editing a rule triggers a rescan."""
        settings = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{fingerprint(f'whole:{settings}' if self.whole_match else settings)}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented credential formats.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    SecretRule("url_password", r"://[^\s:/@]{1,128}:([^\s/@]{3,128})(?=@)", group=1),
)


@dataclass(frozen=True)
class BlobLedger:
    """Findings of previous scans, stored as Parquet under ``folder``. No secret values are stored.

    Each scan writes to a staging subfolder and commits it by renaming. An interrupted scan
    therefore leaves the ledger unchanged, and concurrent scans at worst record duplicate findings.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[SecretRule] = DEFAULT_RULES

    def scan(
        self,
        docs: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        output: str = "secrets",
    ) -> DataFrame:
        """Update the ledger and return ``docs`` with the secrets found in each row.

        The ``output`` column replaces any existing column of that name. It is an array of ``kind``,
        ``start`` and ``end`` (code points, end exclusive), sorted by start and then by rule order.
        ``path_cols`` identify a document version. Null and duplicate paths are allowed: each row is
        returned once, with the findings for its own full text. Null or empty text has no findings.
        """
        self.update(docs, path_cols)
        blob_col = temp_column_name("blob")
        secrets_col = temp_column_name("secrets")
        findings_df = materialize(self.findings()).toDF(blob_col, secrets_col)
        joined_df = docs.withColumn(blob_col, digest(text_or_empty())).join(
            findings_df, blob_col, "left"
        )
        return joined_df.withColumn(output, coalesce(secrets_col, array())).drop(
            blob_col, secrets_col
        )

    def update(self, docs: DataFrame, path_cols: Sequence[str] = ("doc_id",)) -> None:
        """Scan each distinct blob in ``docs`` with the rule versions not yet applied to it."""
        blobs_df = docs.select(
            digest(text_or_empty()).alias("blob"),
            xxhash64(*map(column, path_cols)).alias("holder"),
            text_or_empty().alias("text"),
        )
        # Read each blob's text from one path, so its duplicates are not shuffled to a single task.
        representatives_df = blobs_df.groupBy("blob").agg(
            F.min("holder").alias("holder")
        )
        pending_df = blobs_df.join(
            materialize(self._unseen(representatives_df)), ["blob", "holder"]
        )

        scan_id = uuid.uuid4().hex
        _scan_pending_blobs(pending_df, self.rules).write.parquet(
            f"{self.folder}/unfinished/{scan_id}"
        )
        FileStore(self.spark, self.folder).move(
            f"unfinished/{scan_id}", f"scans/{scan_id}"
        )

    def entries(self) -> DataFrame:
        """Return the applied rule ``versions`` and their ``findings`` per scan and ``blob``."""
        FileStore(self.spark, self.folder).make_folder("scans")
        reader = self.spark.read.schema(_LEDGER_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.folder}/scans")

    def findings(self) -> DataFrame:
        """Return the ``secrets`` of each ``blob`` that has findings under the current rules."""
        findings_df = self.entries().select("blob", inline("findings"))
        rank = array_position(self._versions(), col("version")).cast("int")
        ranked_df = findings_df.withColumn("rank", rank).where("rank > 0")
        kinds = nested_literal([rule.kind for rule in self.rules], "array<string>")
        secrets = transform(
            sort_array(collect_set(struct("start", "rank", "end"))),
            lambda span: struct(
                element_at(kinds, span["rank"]).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        return ranked_df.groupBy("blob").agg(secrets.alias("secrets"))

    def _versions(self) -> Column:
        return nested_literal([rule.version for rule in self.rules], "array<string>")

    def _unseen(self, blobs_df: DataFrame) -> DataFrame:
        """Filter distinct blobs to those that need a scan, adding the missing rule ``versions``."""
        applied_versions = flatten(collect_list("versions")).alias("applied")
        joined_df = blobs_df.join(
            self.entries().groupBy("blob").agg(applied_versions), "blob", "left"
        )
        missing_versions = array_except(self._versions(), coalesce("applied", array()))
        return (
            joined_df.withColumn("versions", missing_versions)
            .drop("applied")
            .where("size(versions) > 0")
        )


def redact_secrets(
    docs: DataFrame, ledger: BlobLedger, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in the ``text`` column of ``docs`` with ``mask``.

    Overlapping or adjacent secrets share one mask. All rows and columns are preserved, and text
    that is null or has no secrets is unchanged.
    """
    secrets_col = temp_column_name("secrets")
    text = col("text")
    masked_text = when(
        size(secrets_col) > 0, _mask_spans(text, col(secrets_col), mask)
    ).otherwise(text)
    return (
        ledger.scan(docs, output=secrets_col)
        .withColumn("text", masked_text)
        .drop(secrets_col)
    )


def _mask_spans(text: Column, secrets: Column, mask: str) -> Column:
    """Mask the secret spans in ``text`` by joining the gaps between them with ``mask``.

    With starts and ends sorted independently, each gap runs from an end to the next start.
    """
    ends = array_prepend(sort_array(secrets["end"]), 0)
    starts = array_append(sort_array(secrets["start"]), F.length(text))
    gaps = F.filter(
        arrays_zip(ends.alias("first"), starts.alias("last")),
        lambda gap, index: (gap["last"] > gap["first"])
        | (index == 0)
        | (index == size(secrets)),
    )

    def extract_gap_text(chunks: Column, gap: Column) -> Column:
        start = gap["first"].cast("int")
        length = (gap["last"] - gap["first"]).cast("int")
        chunk_offset, num_chunks = (
            (num_chars / _CHUNK_SIZE).cast("int") for num_chars in (start, length)
        )
        enclosing_text = array_join(
            F.slice(chunks, chunk_offset + 1, num_chunks + 2), ""
        )
        return substring(enclosing_text, start % _CHUNK_SIZE + 1, length)

    # Chunk the text first: each substring of the full text would recount code points from its start.
    text_chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    return array_join(
        let(
            text_chunks,
            lambda chunks: transform(gaps, partial(extract_gap_text, chunks)),
        ),
        mask,
    )


def _scan_pending_blobs(
    pending_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Scan the blobs in ``pending_df`` and return one ledger entry per blob."""
    matches = flatten(array_compact(array(*map(_find_rule_matches, rules))))
    matches_df = (
        pending_df.select("blob", "versions", matches.alias("matches"))
        .dropDuplicates(["blob"])
        .select("blob", "versions", inline_outer("matches"))
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("blob", "version").orderBy("number")
    )
    finding = struct("version", (col("end") - col("length")).alias("start"), "end")
    return (
        matches_df.withColumn("end", end_offset)
        .groupBy("blob", "versions")
        .agg(collect_list(when(col("is_long_enough"), finding)).alias("findings"))
    )


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return a rule's matches in a pending blob, or null if there are none or it was already run.

    Spark SQL does not expose the offsets of all matches, so each match is also extracted with the
    text since the previous one. The running sum of those lengths (``advance``) is its end offset.
    """
    secrets = regexp_extract_all("text", lit(rule.pattern), rule.group)
    prefixed_matches = regexp_extract_all(
        "text", lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0
    )
    match_arrays = [secrets.alias("secret"), prefixed_matches.alias("stretch")]
    if rule.whole_match:
        match_arrays.append(
            regexp_extract_all("text", lit(rule.pattern), 0).alias("whole")
        )
    match_structs = transform(
        arrays_zip(*match_arrays),
        lambda match, index: struct(
            lit(rule.version).alias("version"),
            index.alias("number"),
            F.length(match["stretch"]).alias("advance"),
            F.length(match["whole" if rule.whole_match else "secret"]).alias("length"),
            (F.length(match["secret"]) >= rule.min_length).alias("is_long_enough"),
        ),
    )
    needs_scan = array_contains("versions", rule.version)
    return when(needs_scan & col("text").rlike(rule.pattern), match_structs)
