"""Layouts and line readers for the three raw extracts in a delivery.

Both readers return ``kind, file_name, line_id, line``: the undecoded bytes of each physical line, with an id that
is unique per extract kind and increasing within each file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, lit

from sectorwise.sources import files
from sectorwise.sources.tables import read_table
from sectorwise.sources.text_lines import read_lines


@dataclass(frozen=True)
class Extract:
    """The fixed layout of a headerless TSV extract."""

    kind: str
    line_table: str
    file_pattern: str
    fields: tuple[str, ...]
    id_fields: tuple[str, ...]


ORGANIZATIONS = Extract(
    kind="organizations",
    line_table="raw_org_lines",
    file_pattern="(?i)^(?!.*(?:categor|concept)).*(?:organi[sz]ation|(?<![a-z])orgs?(?![a-z]))",
    fields=(
        "oid",
        "name",
        "city",
        "state",
        "type",
        "last_touched",
        "analysis_flag",
        "last_touched_ts",
        "source",
        "verified",
        "oc_id",
        "org_type",
    ),
    id_fields=("oid", "oc_id"),
)
CATEGORIES = Extract(
    kind="categories",
    line_table="raw_category_lines",
    file_pattern="(?i)categor",
    fields=("oid", "category_level", "category", "source", "last_touched"),
    id_fields=("oid",),
)
CONCEPTS = Extract(
    kind="concepts",
    line_table="raw_concept_lines",
    file_pattern="(?i)concept",
    fields=(
        "oc_id",
        "name",
        "acronym",
        "canon_oid",
        "state",
        "ghost1",
        "validated",
        "ghost2",
        "merged_into",
        "to_be_deleted",
        "last_touched",
        "ghost3",
    ),
    id_fields=("oc_id", "canon_oid"),
)
EXTRACTS = (ORGANIZATIONS, CATEGORIES, CONCEPTS)

# Glob patterns for non-data files shipped with a delivery.
IGNORED_FILE_PATTERNS = ("README*", "readme*")
# For delivered files, line_id packs the byte offset into this many low bits and the file index into the high bits.
OFFSET_BITS = 44


def read_line_tables(
    spark: SparkSession, data_dir: str, *extracts: Extract
) -> DataFrame:
    """Read and union the raw line tables of the given extracts (all three by default)."""
    line_dfs = [
        read_table(spark, data_dir, extract.line_table).withColumn(
            "kind", lit(extract.kind)
        )
        for extract in extracts or EXTRACTS
    ]
    return reduce(DataFrame.unionByName, line_dfs)


def _discover_extract_files(
    spark: SparkSession, folder: str, ignore: Sequence[str]
) -> dict[str, str]:
    """Map each extract file's relative path to its kind. Raise on unrecognized entries that may contain data."""
    entries = files.list_folder(spark, folder)
    kind_dirs = [
        extract.kind for extract in EXTRACTS if (extract.kind, False) in entries
    ]
    candidates = [
        (
            name,
            name,
            is_file,
            [
                extract.kind
                for extract in EXTRACTS
                if re.search(extract.file_pattern, name)
            ],
        )
        for name, is_file in entries
        if name not in kind_dirs
    ]
    for kind in kind_dirs:
        child_entries = files.list_folder(spark, files.join_path(folder, kind))
        candidates += [
            (f"{kind}/{name}", name, is_file, [kind]) for name, is_file in child_entries
        ]

    file_kinds, unrecognized_paths = {}, []
    for path, name, is_file, matching_kinds in sorted(candidates):
        is_hidden = name.startswith(("_", "."))
        is_marker = is_hidden and not any(
            re.search(extract.file_pattern, name) for extract in EXTRACTS
        )
        if is_marker or any(
            fnmatchcase(part, pattern) for pattern in ignore for part in path.split("/")
        ):
            continue
        if is_file and not is_hidden and len(matching_kinds) == 1:
            file_kinds[path] = matching_kinds[0]
        else:
            unrecognized_paths.append(path)
    if not file_kinds and not kind_dirs:
        raise FileNotFoundError(
            f"no organization, category or concept extract in {folder}"
        )
    if unrecognized_paths:
        raise ValueError(
            f"cannot read {unrecognized_paths} in {folder} as extracts; rename or ignore them"
        )
    return file_kinds


def read_delivery_folder(
    spark: SparkSession,
    folder: str,
    ignore: Sequence[str] = IGNORED_FILE_PATTERNS,
    universal_newlines: bool = False,
) -> DataFrame:
    """Read a folder of raw text files, such as ``Organizations.tsv``, ``orgs-2.tsv.gz`` or ``categories/2027.txt``.

    A file's name tells its kind, unless it lies in a subfolder named for one. Any other subfolder, or a file of no
    clear kind, is an error unless its name matches one of the patterns to ``ignore``. Large files are read in
    parallel, and line ids ascend through the files in name order. Each line also has its byte ``offset`` and its
    ``line_end``. With ``universal_newlines``, a lone CR ends a line too.
    """
    file_kinds = _discover_extract_files(spark, str(folder), ignore)
    if len(file_kinds) > 2 ** (63 - OFFSET_BITS):
        raise ValueError(
            f"{folder} has too many files to number their lines; deliver it in parts"
        )
    paths = [files.join_path(folder, path) for path in file_kinds]
    uris_and_sizes = [
        (files.to_qualified_uri(spark, path), files.size(spark, path)) for path in paths
    ]
    metadata_json = json.dumps(
        [
            {"name": path.rpartition("/")[2], "kind": kind}
            for path, kind in file_kinds.items()
        ]
    )
    file_info = from_json(
        lit(metadata_json), "array<struct<name: string, kind: string>>"
    )[col("file_no")]
    line_id = expr(f"shiftleft(bigint(file_no), {OFFSET_BITS}) + offset AS line_id")
    return read_lines(spark, uris_and_sizes, universal_newlines).select(
        line_id,
        file_info["name"].alias("file_name"),
        "line",
        file_info["kind"].alias("kind"),
        "offset",
        "line_end",
    )
