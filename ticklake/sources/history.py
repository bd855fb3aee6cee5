"""Historical tick files: CSV with a header, or JSON lines.

Only files directly in the history folder whose names end in ``.csv`` or
``.json`` are read; other files and subfolders are skipped (the folder is
matched with ``*.csv`` and ``*.json`` globs, which never descend).

Files are read as text lines so that large files still split across tasks.
A line's number in its file is rebuilt from the scan itself: within one task
the rows of a file split arrive in order, so ``monotonically_increasing_id``
minus the split's first id is the line's index inside the split, and a
running count over the (small) per-split table gives each split's first line
number.  CSV columns are matched by header name in any order, so every data
line is joined with its file's header (one small row per file).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.schemas import TICK_FIELDS
from ticklake.session import new_work_dir
from ticklake.sources.messages import parse_ticks
from ticklake.sources.strict_json import computed_once, iso_timestamp

HISTORY_SUFFIXES = (".csv", ".json")

#: A comma outside double quotes (an even number of quotes follows it).
_CSV_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


#: A whole number cell; casts alone would also take "12d" or "3f".
_NUMBER = r"^\s*([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?|NaN|[-+]?Infinity)\s*$"


def history_glob(folder: str, suffixes: Sequence[str] = HISTORY_SUFFIXES) -> str:
    """One glob matching the wanted files directly in ``folder`` (never below it)."""
    alternatives = ",".join(s.lstrip(".") for s in suffixes)
    return f"{folder.rstrip('/')}/*.{{{alternatives}}}"


def file_lines(text: DataFrame) -> DataFrame:
    """Number the lines of a text scan: (file_name, path, line_no, line).

    ``text`` must be a plain text-source scan with a ``value`` column, before
    any shuffle, so the per-task row order is the file order.
    """
    path = F.url_decode(F.regexp_replace(F.input_file_name(), r"\+", "%2B"))
    raw = text.select(
        F.element_at(F.split(path, "/"), -1).alias("file_name"),
        path.alias("_path"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    by_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(by_file), F.lit(0)))
    return raw.join(F.broadcast(splits), ["_path", "_block"]).select(
        "file_name",
        F.col("_path").alias("path"),
        (F.col("_before") + F.col("_id") - F.col("_first") + F.lit(1)).cast("int").alias("line_no"),
        "line",
    )


def _csv_cells(line: Column) -> Column:
    """Cells of one CSV line with standard quoting; an empty cell is null."""

    def unquote(cell: Column) -> Column:
        quoted = F.regexp_extract(cell, r'^\s*"(.*)"\s*$', 1)
        is_quoted = F.regexp_like(cell, F.lit(r'^\s*".*"\s*$'))
        value = F.when(is_quoted, F.replace(quoted, F.lit('""'), F.lit('"'))).otherwise(cell)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(F.split(line, _CSV_SEPARATOR), unquote)


def _typed(values: dict) -> list[Column]:
    out = []
    for f in TICK_FIELDS:
        v = values[f]
        if f == "coin":
            out.append(v.alias("coin"))
        elif f == "timestamp":
            out.append(iso_timestamp(v).alias("timestamp"))
        else:
            out.append(F.when(v.rlike(_NUMBER), v.try_cast("double")).alias(f))
    return out


def parse_history_lines(lines: DataFrame) -> DataFrame:
    """Typed tick rows of numbered history lines (file_name, line_no, line).

    Files are told apart by ``path`` where the lines have one, else by name.
    Lines of files that are neither CSV nor JSON lines, and lines of files in
    subfolders, are ignored.  Empty lines give no row.  Nothing is cleaned.
    """
    if "path" not in lines.columns:
        lines = lines.withColumn("path", F.col("file_name"))
    direct = ~F.col("file_name").contains("/")
    csv = lines.filter(direct & F.endswith("file_name", F.lit(".csv")))
    jsonl = lines.filter(direct & F.endswith("file_name", F.lit(".json")))

    headers = csv.filter(F.col("line_no") == 1).select(
        "path", F.transform(_csv_cells(F.col("line")), lambda c: F.trim(c)).alias("_h")
    )
    positions = headers.select("path", *[F.array_position("_h", f).alias(f"_p_{f}") for f in TICK_FIELDS])
    data = csv.filter((F.col("line_no") > 1) & (F.trim("line") != "")).join(F.broadcast(positions), "path")
    data = computed_once(data, "_cells", _csv_cells(F.col("line")))
    csv_rows = data.select(
        "file_name",
        "line_no",
        *_typed({f: F.when(F.col(f"_p_{f}") > 0, F.get("_cells", F.col(f"_p_{f}").cast("int") - 1)) for f in TICK_FIELDS}),
    )

    messages = jsonl.filter(F.trim("line") != "").withColumnRenamed("line", "value")
    json_rows = parse_ticks(messages, keep=("file_name", "line_no"))
    return csv_rows.unionByName(json_rows)


def read_history_dir(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV and JSON-lines file directly in ``folder`` as typed tick rows."""
    lines = file_lines(_read_text(spark, history_glob(folder)))
    hidden = _visible_copies(spark, folder)
    if hidden:
        copies = file_lines(_read_text(spark, history_glob(hidden)))
        lines = lines.unionByName(copies.withColumn("file_name", F.substring("file_name", len(_VISIBLE) + 1, 10_000)))
    return parse_history_lines(lines)


_VISIBLE = "shown"


def _visible_copies(spark: SparkSession, folder: str, target: str | None = None) -> str | None:
    """Copy history files whose names begin with ``_`` or ``.``, which Spark's readers skip, under names they read.

    Files that ``target`` already holds are left as they are.
    """
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    source = hadoop.Path(folder)
    files = source.getFileSystem(conf)
    for status in files.listStatus(source) if files.exists(source) else []:
        name = status.getPath().getName()
        if status.isFile() and name[0] in "_." and name.endswith(HISTORY_SUFFIXES):
            target = target or new_work_dir(spark, "hidden-history")
            copy = hadoop.Path(f"{target}/{_VISIBLE}{name}")
            if not copy.getFileSystem(conf).exists(copy):
                hadoop.FileUtil.copy(files, status.getPath(), copy.getFileSystem(conf), copy, False, conf)
    return target


def history_stream(spark: SparkSession, folder: str, copies: str, options: dict[str, str] | None = None) -> DataFrame:
    """New CSV and JSON-lines files directly in ``folder``, as a stream of text lines.

    Files with hidden names, which a stream cannot see, are copied to the
    folder ``copies`` at each start and read from there.  Keep it as long as
    the stream's checkpoint.
    """
    _visible_copies(spark, folder, copies)
    reader = spark.readStream.format("text").options(**(options or {}))
    return reader.load(history_glob(folder)).union(reader.load(history_glob(copies)))


def _read_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    try:
        return spark.read.text(paths)
    except AnalysisException:
        return spark.createDataFrame([], "value string")


def read_history_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed tick rows of CSV history files (a file, a glob or a list), columns matched by header name."""
    lines = file_lines(_read_text(spark, paths))
    return parse_history_lines(lines.filter(F.endswith("file_name", F.lit(".csv"))))


def read_history_jsonl(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed tick rows of JSON-lines history files (a file, a glob or a list)."""
    lines = file_lines(_read_text(spark, paths))
    return parse_history_lines(lines.filter(F.endswith("file_name", F.lit(".json"))))
