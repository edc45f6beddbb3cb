"""Read newline-delimited files by glob pattern, and restore them from a table of lines."""

import posixpath
import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.session import configure, new_scratch_folder
from stakeline.sources.folder import Folder

_LINES_SCHEMA = "load string, file_path string, line_no bigint, line_text string"
_PARTS_SCHEMA = pa.schema(dict.fromkeys(("part", "file_path", "load"), pa.string()))
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_RESTORED_PATH_PATTERN = re.compile(r"folder=in-([^/]*)/file=as-([^/]*)")
_MAX_STORED_NAME_LENGTH = 240


def read_loads(
    spark: SparkSession, base_path: str, patterns: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Read the lines of all files under ``base_path`` that match a glob pattern, in one scan.

    Returns ``load`` (the pattern), ``file_path`` (relative to ``base_path``) and ``line_text``.
    Following Spark convention, a matched folder is read as one logical file made of part files.

    Args:
        numbered: add a 1-based ``line_no``. This requires a second pass over the files.
    """
    folder = Folder(configure(spark), base_path)
    patterns_by_name: dict[str, list[str]] = {}
    for pattern in dict.fromkeys(patterns):
        for name in folder.glob(pattern):
            patterns_by_name.setdefault(name, []).append(pattern)
    name_by_path = {
        _ensure_readable_path(spark, folder, name): name for name in patterns_by_name
    }
    if not name_by_path:
        return spark.createDataFrame([], _LINES_SCHEMA).drop(
            *([] if numbered else ["line_no"])
        )

    escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in name_by_path]
    text_df = spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
    # Match the scan's metadata column, which uses a single slash for URIs without a host.
    part_uris = (uri.replace(":///", ":/", 1) for uri in text_df.inputFiles())
    parts = [
        {
            "part": part_uri,
            "file_path": _decode_original_name(name),
            "load": load_pattern,
        }
        for part_uri in part_uris
        for name in _iter_enclosing_matches(part_uri, name_by_path)
        for load_pattern in patterns_by_name[name]
    ]
    parts_df = spark.createDataFrame(pa.Table.from_pylist(parts, _PARTS_SCHEMA))
    lines = text_df.selectExpr(
        "_metadata.file_path AS part",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    match_error = F.raise_error(F.concat(F.lit("No pattern accounts for "), "part"))
    joined = lines.join(parts_df, "part", "left").withColumn(
        "load", F.coalesce("load", match_error)
    )
    return (
        _number_lines(joined)
        if numbered
        else joined.select("load", "file_path", "line_text")
    )


def restore_files(lines: DataFrame, base_path: str) -> list[str]:
    """Write a table of ``file_path``, ``line_no`` and ``line_text`` as files under ``base_path``.

    Each file becomes a folder of ordered part files, so large files are written in parallel. Names
    are escaped but keep their extension. ``read_loads`` decodes them to the original names, unless
    they were truncated to fit file system limits.

    Returns the folders under ``base_path`` that correspond to the original folders.
    """
    escaped = lines.select(
        _escape_name("in", F.regexp_extract("file_path", r"(?s)\A(.*/)", 1)).alias(
            "folder"
        ),
        _escape_name("as", F.substring_index("file_path", "/", -1)).alias("file"),
        "line_no",
        _sanitize_line_text(),
    )
    keys = "folder", "file", "line_no"
    sorted_df = (
        escaped.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("line_no")
    )
    sorted_df.write.partitionBy("folder", "file").text(str(base_path))
    return Folder(lines.sparkSession, base_path).children()


def _escape_name(prefix: str, name: Column) -> Column:
    escaped = F.replace(
        F.translate(F.url_encode(name), "%", "~"), F.lit("*"), F.lit("~2A")
    )
    truncated = F.concat_ws(
        "...", F.left(escaped, F.lit(99)), F.md5(name), F.right(escaped, F.lit(99))
    )
    safe_name = F.when(F.length(escaped) <= _MAX_STORED_NAME_LENGTH, escaped).otherwise(
        truncated
    )
    return F.concat(F.lit(f"{prefix}-"), safe_name)


def _decode_original_name(name: str) -> str:
    match = _RESTORED_PATH_PATTERN.fullmatch(name)
    return unquote_plus("".join(match.groups()).replace("~", "%")) if match else name


def _sanitize_line_text() -> Column:
    """Sanitize ``line_text`` so it reads back as one complete line with the same JSON meaning.

    A line feed would split the line, and a byte order mark is dropped at the start of a part file.
    """
    single_line = F.replace("line_text", F.lit("\n"), F.lit("\r"))
    starts_with_bom = single_line.startswith("\N{BYTE ORDER MARK}")
    return F.concat_ws("", F.when(starts_with_bom, " "), single_line).alias("line_text")


def _ensure_readable_path(spark: SparkSession, folder: Folder, name: str) -> str:
    """Return a readable path for ``name``, using a scratch copy if Spark would silently skip it."""
    if not posixpath.basename(name).startswith(("_", ".")) and not name.endswith(
        "._COPYING_"
    ):
        return folder / name
    # Keep the extension, from which Spark infers the compression codec.
    copy = Folder(
        spark, new_scratch_folder(spark) + re.search(r"(\.[a-z0-9]+)?\Z", name)[0]
    )
    folder.copy(name, copy)
    return copy.path


def _iter_enclosing_matches(
    part_uri: str, name_by_path: dict[str, str]
) -> Iterator[str]:
    """Yield the name of each glob match that is this file or one of its ancestor folders."""
    path = unquote(part_uri)
    while path:
        if path in name_by_path:
            yield name_by_path[path]
        path = path.rpartition("/")[0]


def _number_lines(lines: DataFrame) -> DataFrame:
    """Number lines using cumulative counts per input split, so no task needs a whole file."""
    split_keys = ["load", "part", "file_block_start"]
    split_stats = lines.groupBy("file_path", *split_keys).agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    running_total = (
        "sum(lines) OVER (PARTITION BY load, file_path ORDER BY part, file_block_start)"
    )
    offsets = split_stats.selectExpr(
        *split_keys, f"{running_total} - last_position AS shift"
    )
    return lines.join(offsets, split_keys).selectExpr(
        "load", "file_path", "position + shift AS line_no", "line_text"
    )
