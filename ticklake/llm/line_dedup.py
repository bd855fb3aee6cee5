"""Dropping lines whose template recurs across documents.

Lines are parsed by a tree of fixed depth, as log templates are: first by the
number of tokens, then by tokens at fixed places, with every token that holds a
digit read as a variable field.  A long line is cut into five slices, and two
lines follow one template if any two of their slices agree; what lies in the
other three is then a variable field, so a change may stand anywhere.  Only
DataFrame functions are used.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.session import new_work_dir
from ticklake.sources.tables import read_table

SLICES, EQUAL_SLICES = 5, 2
LONG = 16
#: A template is frequent if it has more than one in this many lines; as a long line follows ten, at most ten times as many are.
FREQUENT = 10_000


def line_templates(docs: DataFrame) -> DataFrame:
    """``doc``, ``row`` (a hash of id and text), ``line`` number and the ``templates`` that each non-blank line follows."""
    # Fields are masked before lines become rows: filters on the result would otherwise mask every line again.
    masked = F.transform(F.split("text", "\n"), lambda content: F.regexp_replace(F.trim(content), r"(?<!\S)[^\s0-9]*+[0-9]\S*+", "<*>"))
    lines = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("doc_id", "text").alias("row"), F.posexplode(masked).alias("line", "masked"))
    parsed = lines.where("masked != ''").select("doc", "row", "line", F.split("masked", r"\s+").alias("tokens"), "masked")
    n = F.size("tokens")
    cuts = [F.floor(n * i / SLICES).cast("int") for i in range(SLICES + 1)]
    slices = F.array(*(F.xxhash64(F.slice("tokens", lo + 1, hi - lo)) for lo, hi in zip(cuts, cuts[1:])))
    sliced = parsed.select("doc", "row", "line", n.alias("n_tokens"), "masked", F.when(n >= LONG, slices).alias("slices"))
    views = F.array(
        *(F.xxhash64("n_tokens", *(x for i in some for x in (F.lit(i), F.get("slices", F.lit(i))))) for some in combinations(range(SLICES), EQUAL_SLICES))
    )
    whole = F.array(F.xxhash64("n_tokens", "masked"))
    return sliced.select("doc", "row", "line", "n_tokens", F.when(F.col("n_tokens") >= LONG, views).otherwise(whole).alias("templates"))


def recurring_lines(docs: DataFrame, min_tokens: int = 3, short: int = 8, short_uses: int = 5) -> DataFrame:
    """``row`` and ``lines``: the lines of each document that repeat an earlier document's template.

    A template recurs when two documents hold it; one of fewer than ``short``
    tokens, which may also agree by chance, needs ``short_uses`` uses, and
    lines of fewer than ``min_tokens`` tokens are kept.  Its first use (by
    doc_id and line) is no repeat.
    """
    path = new_work_dir(docs.sparkSession, "lines")
    line_templates(docs).where(F.col("n_tokens") >= min_tokens).write.parquet(path)
    lines = docs.sparkSession.read.parquet(path)
    uses = lines.select("doc", "row", "line", "n_tokens", F.explode("templates").alias("template"))
    recurring = (
        uses.groupBy("template")
        .agg(
            F.min(F.struct("doc", "row", "line")).alias("first"),
            F.max("row").alias("last_row"),
            F.min("row").alias("first_row"),
            F.count("*").alias("uses"),
            F.max("n_tokens").alias("n_tokens"),
        )
        .where((F.col("first_row") != F.col("last_row")) & ((F.col("n_tokens") >= short) | (F.col("uses") >= short_uses)))
        .select("template", "uses", F.col("first.row").alias("kept_row"), F.col("first.line").alias("kept_line"))
    )
    template_path = new_work_dir(docs.sparkSession, "templates")
    recurring.write.parquet(template_path)
    recurring = docs.sparkSession.read.parquet(template_path)
    # Lines of frequent templates would meet in a few tasks; these templates are sent to the lines instead.
    often = F.col("uses") * FREQUENT > lines.count()
    frequent = F.broadcast(recurring.where(often))
    rare_uses = uses.join(frequent, "template", "left_anti")
    found = uses.join(frequent, "template").unionByName(rare_uses.join(recurring.where(~often), "template"))
    repeats = found.where("row != kept_row or line != kept_line")
    return repeats.groupBy("row").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame, **rules) -> DataFrame:
    """``docs`` without the lines that repeat an earlier document's template.

    Adds ``n_dropped``, the number of lines that went; all other columns stay,
    and every row does, with an empty text if all its lines went.  Null texts
    stay null.  Repeated rows count as one document and are treated alike.
    """
    keyed = docs.select(F.struct(*map(_quoted, docs.columns)).alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    found = keyed.join(recurring_lines(docs, **rules), "row", "left")
    kept = F.array_join(
        F.filter(
            F.transform(F.split("doc.text", "\n"), lambda content, i: F.struct(content.alias("content"), i.alias("i"))),
            lambda line: ~F.array_contains("lines", line["i"]),
        )["content"],
        "\n",
    )
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(kept)
    columns = [text.alias(c) if c == "text" else F.col(f"doc.{_quoted(c)}") for c in docs.columns]
    return found.select(*columns, F.coalesce(F.size("lines"), F.lit(0)).alias("n_dropped"))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that other documents brought first."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs)
