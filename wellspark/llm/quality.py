"""Quality rules whose cut-offs follow the data instead of fixed numbers.

What is normal differs between languages and sources, so each measure is compared
with the quantiles of its own language and source.  The quantiles come from KLL
sketches, which are built per task and merged: a source with a third of all rows costs
one sketch per task.  The quartiles of a source are blended with those of its language,
and these with those of all documents, the less the more documents there are: a few
dozen speak for themselves, while a single one can't set its own limits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.storage import stored

BLANKS = r"[ \t\n\x0B\f\r]"
_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """``least_words`` and ``most_repeated`` are the base rules for every document.

    A measure is out of range when it lies more than ``reach`` interquartile ranges,
    and at least its margin, beyond the quartiles of its language and source.  With
    ``even_documents``, a source's own quartiles weigh as much as its language's; its
    own weight grows with the square of its documents.
    """

    least_words: int = 50
    most_repeated: float = 0.5
    reach: float = 3.0
    even_documents: float = 5.0
    symbols_margin: float = 0.1  # per word
    lines_margin: float = 0.3  # share of lines
    repeats_margin: float = 0.2  # share of words
    length_margin: float = 1.0  # characters of the mean word


# measure: its formula, its margin in the rules, and whether small values are bad too
MEASURES = {
    "symbols": ("n_symbols / n_words", "symbols_margin", False),
    "lines": ("n_dup_lines / greatest(n_lines, 1)", "lines_margin", False),
    "repeats": ("n_repeat_words / n_words", "repeats_margin", False),
    "length": ("word_chars / n_words", "length_margin", True),
}


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS + "+"))


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t\\n\\x0B\\f\\r]"))
    return F.transform(lines, lambda line: F.xxhash64(line))


def add_counts(docs: DataFrame) -> DataFrame:
    """The rows without ``text`` and with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_lines`` and ``n_repeat_words`` (words in three-word runs that occur twice or
    more in the text).  A null text counts as an empty one."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Each step is a column of its own, so that arrays are built once per row.
    df = docs.withColumn("_text", text).withColumn("_words", F.transform(_words(F.col("_text")), lambda w: F.xxhash64(w)))
    df = df.withColumn("n_words", F.size("_words").cast("long")).withColumn("_lines", _duplicate_lines(F.col("_text")))
    # Equal runs become neighbours when sorted by their hash.
    runs = F.expr(
        "transform(sequence(0, size(_words) - 3), "
        "i -> named_struct('run', xxhash64(_words[i], _words[i + 1], _words[i + 2]), 'place', i))"
    )
    none = F.array().cast("array<struct<run: bigint, place: int>>")
    df = df.withColumn("_runs", F.when(F.col("n_words") >= _WINDOW, F.sort_array(runs)).otherwise(none))
    df = df.withColumn("_again", F.expr(
        "sort_array(transform(filter(_runs, (x, i) -> (i > 0 AND _runs[greatest(i - 1, 0)].run = x.run) OR "
        "(i < size(_runs) - 1 AND _runs[least(i + 1, size(_runs) - 1)].run = x.run)), x -> cast(x.place AS bigint)))"
    ))
    covered = F.expr(
        "aggregate(_again, named_struct('n', 0L, 'at', -3L), "
        "(acc, i) -> named_struct('n', acc.n + least(3L, i - acc.at), 'at', i), acc -> acc.n)"
    )
    return df.select(
        *[c for c in docs.columns if c != "text"],
        "n_words",
        (F.length("_text") - F.regexp_count("_text", F.lit(BLANKS))).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        covered.alias("n_repeat_words"),
    )


def source_limits(counted: DataFrame, rules: QualityRules) -> DataFrame:
    """The lowest and highest allowed value of each measure, per language and source."""
    measured = counted.where(~F.col("base_failed")).select(
        "_lang", "_source", *[F.expr(f"cast({formula} AS double)").alias(m) for m, (formula, _, _) in MEASURES.items()]
    )
    by_source = measured.groupBy("_lang", "_source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    )
    sketches = stored(by_source, "quality-sketches")

    merged = [F.kll_merge_agg_double(m) for m in MEASURES]
    by_lang = sketches.groupBy("_lang").agg(F.sum("n").alias("n_of_lang"), *[x.alias(m + "_of_lang") for m, x in zip(MEASURES, merged)])
    n, *of_all = sketches.agg(F.sum("n"), *merged).first()  # one row: a sketch per measure
    every = sketches.join(by_lang, "_lang").withColumns({m + "_of_all": F.lit(x if n else None).cast("binary") for m, x in zip(MEASURES, of_all)})
    # The weight of a group's own quartiles against those of the group around it.
    own, of_lang = (F.pow(n, F.lit(2)) / (F.pow(n, F.lit(2)) + rules.even_documents**2) for n in (F.col("n"), F.col("n_of_lang")))
    limits = []
    for m, (_, margin, low) in MEASURES.items():

        def quartile(q: float) -> Column:
            source, lang, all_ = (F.kll_sketch_get_quantile_double(m + of, F.lit(q)) for of in ("", "_of_lang", "_of_all"))
            return own * source + (1 - own) * (of_lang * lang + (1 - of_lang) * all_)

        q1, q3 = quartile(0.25), quartile(0.75)
        slack = F.greatest(rules.reach * (q3 - q1), F.lit(getattr(rules, margin)))
        limits.append((q3 + slack).alias(m + "_high"))
        if low:
            limits.append((q1 - slack).alias(m + "_low"))
    return every.select("_lang", "_source", *limits)


def judge(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows without ``text``, with their counts, ``base_failed`` and ``kept``.

    ``docs`` has ``text``, ``lang``, ``source`` and any other columns; those named
    like a count are replaced.  A null language or source is a group of its own.
    Every row gets a verdict; null, empty and wordless texts fail the base rules.
    """
    counted = add_counts(docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words", "base_failed", "kept"))
    base_failed = (F.col("n_words") < rules.least_words) | (F.col("n_repeat_words") > rules.most_repeated * F.col("n_words"))
    key = lambda name: F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))
    counted = stored(
        counted.withColumns({"base_failed": base_failed, "_lang": key("lang"), "_source": key("source")}), "quality-counts"
    )
    limits = stored(source_limits(counted, rules), "quality-limits")
    within = F.lit(True)
    for m, (formula, _, low) in MEASURES.items():
        within &= F.expr(formula) <= F.col(m + "_high")
        if low:
            within &= F.expr(formula) >= F.col(m + "_low")
    # A source whose documents all fail the base rules has no limits.
    kept = F.when(F.col("base_failed"), False).otherwise(F.coalesce(within, F.lit(True)))
    return counted.join(limits, ["_lang", "_source"], "left").withColumn("kept", kept).drop("_lang", "_source", *limits.columns)


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that are kept; all columns stay."""
    return judge(docs.select("text", "lang", "source", F.struct("*").alias("document")), rules).where("kept").select("document.*")
