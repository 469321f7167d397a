"""Generate draft mapping files for a new vendor from existing vendors' mappings."""

import json
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedworks.config.mapping import EntityMapping
from feedworks.errors import MappingError
from feedworks.functions.names import catalog_identifier
from feedworks.functions.paths import is_json_file
from feedworks.runtime import collect_bounded, create_local_df
from feedworks.sources.files import FileStore

# Columns that match only on format score at most 2/3; unrelated columns score near 0.
MIN_SIMILARITY = 0.4

_DRAFT_SCHEMA = (
    "source_name string, entity_name string, target_column string, source_column string, "
    "resembles string, similarity double, file_path string, content string"
)


class MappingTemplate(NamedTuple):
    """An existing mapping in both parsed and raw JSON form."""

    mapping: EntityMapping
    content: str


class _ColumnMatch(NamedTuple):
    vendor_column: str | None
    known_column: str
    similarity: float | None


def templates(
    documents_df: DataFrame, known_columns: Collection[str]
) -> list[MappingTemplate]:
    """Return each entity's most common mapping, among those that read any of ``known_columns``."""
    json_files_df = documents_df.where(is_json_file(col("file_path"))).select(
        "file_path", "content"
    )
    mapping_counts, content_by_mapping = Counter(), {}
    for _, content in sorted(collect_bounded(json_files_df, "mapping files")):
        try:
            mapping = EntityMapping.from_json(content)
        except MappingError:
            continue
        if mapping.entity_name and mapping.reads_any(known_columns):
            mapping_counts[mapping] += 1
            content_by_mapping.setdefault(mapping, content)
    template_by_entity = {}
    for mapping, _ in mapping_counts.most_common():
        template_by_entity.setdefault(
            mapping.entity_name, MappingTemplate(mapping, content_by_mapping[mapping])
        )
    return list(template_by_entity.values())


def draft_mappings(
    scores_df: DataFrame,
    mapping_templates: list[MappingTemplate],
    draft_store: FileStore,
) -> DataFrame:
    """Write a draft per new source and template, and return one row per drafted column.

    ``scores_df`` is the output of ``score_column_similarity``, whose size depends only on the
    number of columns. A template is used if all its key columns are matched. An unmatched target
    column keeps its type and default in the draft, and has a null ``source_column`` in the result.
    """
    candidates_by_source = defaultdict(list)
    candidates_df = scores_df.where(col("similarity") >= MIN_SIMILARITY)
    for source_name, *match in collect_bounded(candidates_df, "column pairs"):
        candidates_by_source[source_name].append(_ColumnMatch(*match))
    report_rows = [
        row
        for source_name, candidates in candidates_by_source.items()
        for template in mapping_templates
        for row in _write_draft(draft_store, source_name, template, candidates)
    ]
    return create_local_df(scores_df.sparkSession, report_rows, _DRAFT_SCHEMA)


def _write_draft(
    draft_store: FileStore,
    source_name: str,
    template: MappingTemplate,
    candidates: list[_ColumnMatch],
) -> list[tuple]:
    entity_name = template.mapping.entity_name
    source_columns = {
        spec.name: spec.source for spec in template.mapping.columns if spec.source
    }
    best_matches = _match_one_to_one(
        match for match in candidates if match.known_column in source_columns.values()
    )
    renames = {
        best_matches[known_column].vendor_column: name
        for name, known_column in source_columns.items()
        if known_column in best_matches
    }
    if not renames or not (source_columns.keys() & template.mapping.keys) <= set(
        renames.values()
    ):
        return []

    document = json.loads(template.content) | {"column_mappings": renames}
    content = json.dumps(document, indent=2, ensure_ascii=False)
    path = f"/{catalog_identifier(source_name)}/{catalog_identifier(entity_name)}.json"
    draft_store.write_text(path, content)
    return [
        (
            source_name,
            entity_name,
            name,
            *best_matches.get(known_column, _ColumnMatch(None, known_column, None)),
            path,
            content,
        )
        for name, known_column in source_columns.items()
    ]


def _match_one_to_one(candidates: Iterable[_ColumnMatch]) -> dict[str, _ColumnMatch]:
    """Greedily match columns one-to-one by descending similarity, keyed by known column."""
    best_matches, used_vendor_columns = {}, set()
    for match in sorted(
        candidates, key=lambda candidate: (-candidate.similarity, candidate)
    ):
        if (
            match.known_column not in best_matches
            and match.vendor_column not in used_vendor_columns
        ):
            best_matches[match.known_column] = match
            used_vendor_columns.add(match.vendor_column)
    return best_matches
