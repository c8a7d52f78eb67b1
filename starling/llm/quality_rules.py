"""Quality rules whose thresholds follow the data.

Each document is measured with built-in functions only. For every language and
source a mergeable quantile sketch (KLL) of each measure is kept; the upper
fence of a group replaces a fixed cutoff. It lies above a high quantile by a
multiple of that quantile's distance from the median: most texts have no repeats
and no symbols, so quartiles are zero in every group and would not tell them apart.
Groups too small to judge use the merged sketches of their language. Documents are then joined with their group's fences and filtered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.common import saved

MIN_WORDS = 50
# A group needs this many documents to have fences of its own.
MIN_GROUP_DOCS = 100
# What a larger part of a group shares than lies above this quantile is normal there.
HIGH_QUANTILE = 0.85
FENCE_RANGES = 3.0
# A fence lies above that quantile by this much at least: a group of like texts
# must not reject a text for one odd character or one repeated line.
LEAST_MARGIN = {
    "symbol_share": 0.01,  # symbols per character of words
    "dup_line_share": 0.1,  # lines seen before in the text
    "repeat_share": 0.05,  # words inside repeated three-word windows
    "mean_word": 1.0,  # characters per word
}
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SPACE = r"[\x20\x09-\x0D]"


def _measured(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Counts and shares of every whole text; the columns ``carry`` travel in a struct."""
    words = F.array_remove(F.split("text", f"{SPACE}+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(*[F.get("words", i + k) for k in range(3)]).alias("h"), i.alias("i"))

    # In hash order, a repeated window stands next to its copy.
    sorted_windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size("words") - 3), window))
    repeated = F.filter(
        "windows",
        lambda w, i: (w["h"] == F.get("windows", i - 1)["h"]) | (w["h"] == F.get("windows", i + 1)["h"]),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w["i"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    counted = (
        docs.select(
            F.struct(*carry).alias("doc"),
            F.col("lang").cast("string").alias("lang"),
            F.col("source").cast("string").alias("source"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .select("*", words.alias("words"), lines.alias("lines"))
        .select("*", F.when(F.size("words") >= 3, sorted_windows).alias("windows"))
        .select(
            "doc",
            "lang",
            "source",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        )
    )

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return counted.select(
        "doc",
        "lang",
        "source",
        *BASE,
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("word_chars", "n_words").alias("mean_word"),
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
    )


def fences(measured: DataFrame) -> DataFrame:
    """One row per language and source: the largest accepted value of each measure."""
    names = list(LEAST_MARGIN)
    groups = measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"), *[F.expr(f"kll_sketch_agg_double({m})").alias(m) for m in names]
    )
    groups = saved(groups, "quality-sketches")
    by_lang = groups.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.expr(f"kll_merge_agg_double({m})").alias(f"_{m}") for m in names]
    )

    def fence(m: str) -> Column:
        sketch = f"if(docs >= {MIN_GROUP_DOCS}, {m}, _{m})"
        middle, high = (F.expr(f"kll_sketch_get_quantile_double({sketch}, {q}D)") for q in (0.5, HIGH_QUANTILE))
        return (high + F.greatest(F.lit(LEAST_MARGIN[m]), FENCE_RANGES * (high - middle))).alias(f"max_{m}")

    joined = groups.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[fence(m) for m in names])


def judge(docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Measures and verdict of every document.

    Needs ``text``, ``lang`` and ``source``. Returns one row per input row: the
    struct ``doc`` with the columns named in ``carry``, the counts n_words,
    word_chars, n_symbols, n_dup_lines and n_repeat_words, base_failed and kept.
    A null text is empty and fails. Null languages and sources are groups like
    any other. Sketches are approximate, so a document right at a fence may fall
    to either side in another run. Repeated rows count and are judged each.
    """
    measured = saved(_measured(docs, carry), "quality-measures")
    # Saved first, so that the join is planned by the size the table has.
    limits = saved(fences(measured), "quality-fences")
    joined = measured.join(
        limits,
        measured["lang"].eqNullSafe(limits["of_lang"]) & measured["source"].eqNullSafe(limits["of_source"]),
        "left",
    )
    # A group without fences has only texts that failed before.
    within = F.lit(True)
    for m in LEAST_MARGIN:
        within = within & F.coalesce(F.col(m) <= F.col(f"max_{m}"), F.lit(False))
    return joined.select("doc", *BASE, "base_failed", (~F.col("base_failed") & within).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return judge(docs, docs.columns).where("kept").select("doc.*")
