"""Quality rules whose cutoffs come with a guarantee: few good documents are turned away.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import WORD, crc_rest, shared_folder, written

WINDOW = 8
#: Shares that a document is judged by, and the cutoffs each may get.
SIGNALS = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "line_share": "n_dup_lines / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
}
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)


def text_signals(docs: DataFrame) -> DataFrame:
    """Counts over each whole text; a null text has no words, lines or characters.

    n_words and word_chars (code points in words), n_symbols, n_capitals (A-Z),
    n_lines with a word and n_dup_lines that equal an earlier one, and
    n_repeat_words: words in runs of eight words that stand in the text twice
    or more. Runs are compared by a 64-bit hash; only texts where two hashes
    agree are looked at more closely.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = text
    for space in " \n\t\r\x0b\x0c":
        bare = F.replace(bare, F.lit(space), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.char_length(bare).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        lines.alias("lines"), F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("words"))
    # Hashes of runs of 2, 4 and 8 words, each from two of the step before.
    held, width = "words", 1
    while width < WINDOW:
        whole = f"slice({held}, 1, greatest(size({held}) - {width}, 0))"
        counted = counted.withColumn(f"runs_{2 * width}", F.expr(f"transform({whole}, (h, i) -> xxhash64(h, {held}[i + {width}]))"))
        held, width = f"runs_{2 * width}", 2 * width
    runs = F.col(f"runs_{WINDOW}")
    repeated = F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.expr(_covered(f"runs_{WINDOW}"))).otherwise(F.lit(0))
    return counted.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_capitals",
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"))


def _covered(runs: str) -> str:
    """SQL for the number of words in runs that occur twice: sort the runs, keep those like a neighbour, add up what they cover."""
    ordered = f"sort_array(transform({runs}, (h, i) -> struct(h, i)))"
    return (f"aggregate(array({ordered}), 0, (n, o) -> aggregate(sort_array(transform(filter(o, (x, k) -> "
            f"(k > 0 and o[greatest(k - 1, 0)].h = x.h) or (k < size(o) - 1 and o[least(k + 1, size(o) - 1)].h = x.h)), x -> x.i)), "
            f"struct(0 as total, -{WINDOW} as last), (s, i) -> struct(s.total + least({WINDOW}, i - s.last) as total, i as last)).total)")


def log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series at n + 8, less the factors in between; exact to about 12 digits."""
    n = n.cast("double")  # the products below pass the largest long from n = 55,000 on
    z = n + F.lit(8.0)
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - F.log((n + 1) * (n + 2) * (n + 3) * (n + 4)) - F.log((n + 5) * (n + 6) * (n + 7))


def binomial_tail(hits: Column, trials: Column, chance: float) -> Column:
    """Exact chance of at most ``hits`` successes in ``trials``: the one-sided test that the true rate is below ``chance``.

    Terms are added from the last one down, each from its neighbour by their
    ratio. Terms over 40 standard deviations away are below 1e-300.
    """
    last = log_factorial(trials) - log_factorial(hits) - log_factorial(trials - hits) + hits * math.log(chance) + (trials - hits) * math.log1p(-chance)
    span = F.least(hits, F.ceil(40 * F.sqrt(trials * chance) + 40)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(s: Column, i: Column) -> Column:
        term = s["term"] * (hits - i + 1) / (trials - hits + i) * ((1 - chance) / chance)
        return F.struct(term.alias("term"), (s["total"] + term).alias("total"))

    steps = F.when(span > 0, F.sequence(F.lit(1), F.greatest(span, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    total = F.aggregate(steps, start, add, lambda s: s["total"])
    return F.when(hits > trials * chance, F.lit(1.0)).otherwise(F.least(F.exp(last) * total, F.lit(1.0)))


def certified_cutoffs(signals: DataFrame, labels: DataFrame, most_lost: float = 0.05, doubt: float = 0.05) -> DataFrame:
    """One rule per language, a cutoff for each useful signal, that provably turns away few good documents.

    One half of the labelled documents chooses the rule: for every signal the
    lowest cutoff above which most documents are bad and hardly a good one is
    lost. The other half tests that whole rule once, with an exact binomial
    bound: it loses at most ``most_lost`` of the language's good documents,
    with at most ``doubt`` chance that this is wrong for any language (the
    doubt is divided by their number). A language whose labels can't prove it
    gets no rule. Documents without a language are one group of their own.

    ``labels`` has doc_id and quality (1 good, 0 bad); of repeated labels the
    lowest counts. Returns _lang and one cutoff per signal, null for none.
    """
    labels = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("_labelled")).agg(F.min("quality").alias("quality"))
    judged = signals.join(labels, F.col("doc_id") == F.col("_labelled")).withColumn("tests", crc_rest(F.col("doc_id"), 2) == 1)
    shares = F.explode(F.array(*(F.struct(F.lit(n).alias("signal"), F.expr(e).alias("share")) for n, e in SIGNALS.items())))
    own = judged.where("not tests").select(F.col("lang").alias("_lang"), "quality", shares.alias("s")).select(
        "_lang", "quality", "s.*", F.explode(F.array(*map(F.lit, CUTOFFS))).alias("cutoff"))
    counts = own.groupBy("_lang", "signal", "cutoff").agg(
        F.count_if(F.expr("quality = 0 and share > cutoff")).alias("bad"), F.count_if(F.expr("quality = 1 and share > cutoff")).alias("good"),
        F.count_if(F.expr("quality = 1")).alias("all_good"))
    useful = counts.where((F.col("bad") > F.col("good")) & (F.col("good") <= F.col("all_good") * (most_lost / 2 / len(SIGNALS))))
    rules = useful.groupBy("_lang").pivot("signal", list(SIGNALS)).agg(F.min("cutoff")).withColumnsRenamed({n: f"{n}_cutoff" for n in SIGNALS})
    tested = judged.where("tests and quality = 1").join(rules, F.col("lang").eqNullSafe(F.col("_lang"))).groupBy("_lang").agg(
        F.count_if(_over()).alias("lost"), F.count("*").alias("good"))
    number = rules.agg(F.greatest(F.count("*"), F.lit(1)).alias("languages"))
    proven = tested.crossJoin(F.broadcast(number)).where(binomial_tail(F.col("lost"), F.col("good"), most_lost) <= doubt / F.col("languages"))
    return rules.join(proven.select(F.col("_lang").alias("_proven")), F.col("_lang").eqNullSafe(F.col("_proven")), "left_semi")


def _over() -> Column:
    """Whether any signal is over its cutoff."""
    over = F.lit(False)
    for name, share in SIGNALS.items():
        over = over | F.coalesce(F.expr(share) > F.col(f"{name}_cutoff"), F.lit(False))
    return over


def quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Signals of every document, whether it fails the fixed rules, and whether it is kept.

    base_failed: fewer than 20 words, or over 30 % of them in repeated runs.
    Other documents are kept unless a signal is over its cutoff in the proven
    rule of their language. Returns one row per row of ``docs``.
    """
    folder = shared_folder(docs.sparkSession)
    signals = written(text_signals(docs), folder, "signals")
    cutoffs = written(certified_cutoffs(signals, labels), folder, "cutoffs")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return signals.join(cutoffs, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & ~_over()).alias("kept"))
