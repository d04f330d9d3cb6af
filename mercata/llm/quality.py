"""Quality rules whose thresholds follow each language and source.

Texts are measured by built-in functions. For every language and source,
mergeable quantile sketches describe how each measure is spread, and a document
fails if it lies far outside the middle half of its own group. The fewer documents
a group has, the more its quartiles lean on those of its language, and these on
those of the whole table, so no cutoff has to be set by hand for any of them. For
symbols and repeated lines no group is allowed more than the median source, so a
source full of junk does not pass it as usual.

Defined cases: a null text has no words and fails the base rule; null languages
and sources are groups of their own; repeated rows are judged alike; an empty
table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: Measures, and the least distance from the middle half that counts as far out where a group hardly varies.
MEASURES = {"word_length": 0.5, "symbol_rate": 0.1, "dup_line_rate": 0.4}

#: Measures of junk, whose upper limit is never above that of the median source.
JUNK = ("symbol_rate", "dup_line_rate")

#: The quartiles of the next larger group count as much as those of so many own documents.
BORROWED = 50


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, width: int = 8) -> Column:
    """Number of words inside runs of ``width`` words that occur more than once in the list."""

    def count(starts: Column) -> Column:
        first = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))
        step = lambda acc, at: F.struct((acc["n"] + F.least(F.lit(width), at - acc["last"])).alias("n"), at.alias("last"))
        return F.aggregate(starts, first, step, lambda acc: acc["n"])

    def twins(runs: Column) -> Column:
        same = lambda run, k: F.coalesce(F.get(runs, k)["hash"] == run["hash"], F.lit(False))
        return F.filter(runs, lambda run, k: same(run, k - 1) | same(run, k + 1))

    def positions(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
        return F.sort_array(F.transform(let(runs, twins), lambda run: run["at"]))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - width + 1), lambda at: F.xxhash64(F.slice(words, at, width)))
    some = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), count(positions(h))).otherwise(0))
    return F.when(F.size(words) < width, 0).otherwise(some)


def text_measures(text: Column) -> Column:
    """Struct of word, character, symbol, line and repetition counts of a text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    whole = lambda c, name: c.cast("bigint").alias(name)
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    return let(
        F.struct(words.alias("words"), of_lines.alias("lines")),
        lambda t: F.struct(
            whole(F.size(t["words"]), "n_words"),
            whole(F.length(F.array_join(t["words"], "")), "word_chars"),
            whole(F.regexp_count(text, F.lit(SYMBOL)), "n_symbols"),
            whole(t["lines"]["dup"], "n_dup_lines"),
            whole(repeated_words(t["words"]), "n_repeat_words"),
            whole(t["lines"]["n"], "n_lines"),
        ),
    )


def group_fences(measured: DataFrame, reach: float) -> DataFrame:
    """(lang, source, fences) with the lowest and highest usual value of each measure."""
    sketches = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    )
    sketches = materialize(sketches, "quantile-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]

    def quartiles(own: DataFrame, name: str) -> DataFrame:
        side = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
        halves = [F.struct(side(m, 0.25).alias("low"), side(m, 0.75).alias("high")).alias(m) for m in MEASURES]
        return own.select(*[c for c in ("lang", "source") if c in own.columns], F.struct("n", *halves).alias(name))

    def blend(own: Column, wider: Column) -> Column:
        share = own["n"] / (own["n"] + BORROWED)
        side = lambda m, s: (share * own[m][s] + (1 - share) * wider[m][s]).alias(s)
        return F.struct(*[F.struct(side(m, "low"), side(m, "high")).alias(m) for m in MEASURES])

    def span(half: Column, m: str) -> Column:
        return F.greatest(reach * (half["high"] - half["low"]), F.lit(MEASURES[m]))

    of_group = quartiles(sketches, "group")
    of_lang = quartiles(sketches.groupBy("lang").agg(*merged), "language").withColumnRenamed("lang", "_lang")
    of_all = quartiles(sketches.agg(*merged).filter("n > 0"), "table")
    of_source = quartiles(sketches.groupBy("source").agg(*merged), "own")
    limit = lambda m: F.col("own")[m]["high"] + span(F.col("own")[m], m)
    limits = of_source.agg(F.struct(*[F.percentile_approx(limit(m), 0.5).alias(m) for m in JUNK]).alias("limits"))
    levels = of_group.join(of_lang, F.col("lang").eqNullSafe(F.col("_lang"))).join(F.broadcast(of_all)).join(F.broadcast(limits))  # one row each
    usual = levels.withColumn("wider", blend(F.col("language"), F.col("table"))).withColumn("usual", blend(F.col("group"), F.col("wider")))
    fences = []
    for m in MEASURES:
        half = F.col("usual")[m]
        high = half["high"] + span(half, m)
        high = F.least(high, F.col("limits")[m]) if m in JUNK else high
        fences.append(F.struct((half["low"] - span(half, m)).alias("low"), high.alias("high")).alias(m))
    return usual.select("lang", "source", F.struct(*fences).alias("fences"))


def judge_quality(
    docs: DataFrame, reach: float = 5.0, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """The measures of every document, ``base_failed`` and ``kept``.

    The base rule asks for 20 words, with at most 30% of them in repeated runs.
    Documents that pass it are dropped if a measure lies more than ``reach``
    times the width of the middle half outside of it, or if it has more symbols
    or repeated lines than the median source allows.
    """
    read = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{lang_col}`").alias("lang"),
        F.col(f"`{source_col}`").alias("source"),
        text_measures(F.col(f"`{text_col}`").cast("string")).alias("m"),
    )
    measured = materialize(read.select("id", "lang", "source", "m.*"), "measures").withColumns(
        {
            "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
            "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
            "symbol_rate": F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
            "dup_line_rate": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        }
    )
    fences = group_fences(measured.filter("not base_failed"), reach).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & F.col(m).between(F.col(f"fences.{m}.low"), F.col(f"fences.{m}.high"))
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(True))
    return measured.join(fences, same, "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
