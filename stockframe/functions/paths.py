"""Expressions for building catalog folder paths and converting labels to safe file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName, column, or_default

# Transliteration table from each Russian letter to the closest single Latin letter.
_CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
_LATIN = "abvgdeezzijklmnoprstufhccss-y-eua"

# File systems allow 255 bytes per path segment and 4,096 for the full path.
MAX_SEGMENT_LENGTH = 200
_MAX_PATH_LENGTH = 3_000


def folder_path(folder: ColumnOrName = "folder", mode: str = "lenient") -> Column:
    """Build the path of a stock row's folder.

    ``lenient`` treats null parts as empty, so a top-level folder becomes ``/Name``. ``strict`` returns
    null if either part is null. ``leaf`` returns only the folder name.
    """
    parent_path = column(folder)["path_name"]
    name = column(folder)["name"]
    if mode == "lenient":
        return F.concat(or_default(parent_path, ""), F.lit("/"), or_default(name, ""))
    if mode == "strict":
        return F.concat(parent_path, F.lit("/"), name)
    if mode == "leaf":
        return name
    raise ValueError(f"Unknown path mode {mode!r}; use lenient, strict or leaf.")


def first_segment(path: ColumnOrName) -> Column:
    return F.substring_index(path, "/", 1)


def top_folder(folder: ColumnOrName = "folder") -> Column:
    """Return the top-level ancestor of a stock row's folder, or the folder itself if it has no parent."""
    parent_path = column(folder)["path_name"]
    name = column(folder)["name"]
    return F.when(parent_path != "", first_segment(parent_path)).otherwise(
        or_default(name, "")
    )


def safe_file_name(label: ColumnOrName) -> Column:
    """Convert a label to ASCII characters that are safe in any file system and locale.

    Only labels over the path length limit are truncated, replacing the middle with a hash of the full label.
    """
    transliterated = F.translate(
        label, _CYRILLIC + _CYRILLIC.upper(), _LATIN + _LATIN.upper()
    )
    sanitized = F.regexp_replace(transliterated, "[^A-Za-z0-9_-]+", "_")
    affix_length = F.lit(MAX_SEGMENT_LENGTH)
    truncated = F.concat_ws(
        "_",
        F.left(sanitized, affix_length),
        F.md5(label),
        F.right(sanitized, affix_length),
    )
    return F.when(F.length(sanitized) > _MAX_PATH_LENGTH, truncated).otherwise(
        sanitized
    )


def split_path_segments(name: str, max_length: int) -> dict[str, Column]:
    """Split column ``name`` into enough path segments (``name``, ``name_2``, ...) to cover ``max_length``.

    Spark requires a uniform partition depth across a dataset, so shorter values are padded with ``-`` segments.
    """
    segments = {}
    for index, start in enumerate(
        range(1, max(max_length, 1) + 1, MAX_SEGMENT_LENGTH), 1
    ):
        segment = F.nullif(F.substring(name, start, MAX_SEGMENT_LENGTH), F.lit(""))
        segments[name if index == 1 else f"{name}_{index}"] = or_default(segment, "-")
    return segments
