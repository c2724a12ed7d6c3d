"""Quality rules for documents, with cutoffs whose false rejections are bounded by labelled examples.

Every measure, cutoff and verdict is a DataFrame expression.  A rule rejects a
document whose share of symbols, repeated words, repeated lines or repeated
passages lies above a cutoff.  Cutoffs come from documents labelled good, per
stratum (language): a cutoff counts as safe only if the exact binomial bound
says, at the chosen confidence, that it rejects no more than the allowed part
of the good documents.  The allowance is divided among the rules and the
confidence corrected for all strata and rules, so both hold for the whole
filter.  Within a rule the cutoffs are tried from the mildest on and the search
ends at the first that fails, which needs no further correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.components import small
from martlake.session import checkpoint

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "stutter": ("n_stutter", "n_words"),
    "lines": ("n_dup_lines", "n_lines"),
    "passages": ("n_repeat_words", "n_words"),
}
CUTOFFS = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01]


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(hashes: Column) -> Column:
    """Words inside windows of eight words that occur at least twice, from the words' hashes."""

    def joined(step: int):
        return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        again = lambda s: F.filter(
            F.transform(s, lambda e, i: F.when((e.x == F.get(s, i - 1).x) | (e.x == F.get(s, i + 1).x), e.i)), lambda i: i.isNotNull()
        )
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        step = lambda a, i: F.struct((a.n + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last"))
        return F.aggregate(F.array_sort(let(ordered, again)), start, step, lambda a: a.n)

    eights = let(let(let(hashes, joined(1)), joined(2)), joined(4))
    whole = F.slice(eights, F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))
    return let(whole, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use, over whole texts; a null text counts as empty.

    ``n_words`` and ``word_chars`` (words between blanks and control characters
    from tab to carriage return), ``n_symbols`` (``#*$%&|<>``), ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one),
    ``n_repeat_words`` (words in eight-word windows found twice or more) and
    ``n_stutter`` (words equal to the one before).  Columns of these names are
    replaced.
    """
    t = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(t, BLANKS), "")
    by_words = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.length(F.array_join(w, "")).alias("word_chars"),
        let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.struct(
            _repeat_words(h).alias("n_repeat_words"),
            F.size(F.filter(h, lambda x, i: x == F.get(h, i - 1))).alias("n_stutter"),
        )).alias("h"),
    ))
    by_lines = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    out = docs.withColumns({
        "_w": by_words, "_l": by_lines, "n_symbols": F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).cast("bigint"),
    })
    columns = {c: F.col(f"_w.{c}") for c in ("n_words", "word_chars")} | {c: F.col(f"_w.h.{c}") for c in ("n_repeat_words", "n_stutter")}
    columns |= {c: F.col(f"_l.{c}") for c in ("n_lines", "n_dup_lines")}
    return out.withColumns({c: x.cast("bigint") for c, x in columns.items()}).drop("_w", "_l")


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or made up of repeated passages for more than three tenths."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def _share(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


def binomial_tail(n: Column, k: Column, p: Column) -> Column:
    """P(X <= k) for X binomial (n, p), summed in logarithms; 1 where k is no less than the mean."""
    odds = F.log(p / (1 - p))
    first = n * F.log(1 - p)
    start = F.struct(first.alias("log"), F.exp(first).alias("sum"))

    def step(a: Column, i: Column) -> Column:
        log = a["log"] + F.log((n - i + 1) / i) + odds
        return F.struct(log.alias("log"), (a["sum"] + F.exp(log)).alias("sum"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n * p, 1.0).otherwise(F.aggregate(terms, start, step, lambda a: a["sum"]))


def safe_cutoffs(labelled: DataFrame, stratum: str, allowed: float = 0.05, doubt: float = 0.05) -> DataFrame:
    """One row per stratum with a cutoff for every rule, null where a rule has none.

    ``labelled`` holds measures and the column ``good``.  With probability
    1 - ``doubt``, no stratum loses more than the part ``allowed`` of its good
    documents to all rules together.  Among the safe cutoffs of a rule the one
    that rejects most bad documents beyond good ones is taken, the mildest on ties.
    """
    tests = [(rule, i, c) for rule in RULES for i, c in enumerate(CUTOFFS)]
    lost = lambda rule, c, good: F.sum(F.when((_share(rule) > c) & (F.col("good") == good), 1).otherwise(0))
    counts = checkpoint(labelled.groupBy(F.col(stratum).alias("stratum")).agg(
        F.sum(F.col("good").cast("bigint")).alias("n"),
        *[lost(rule, c, good).alias(f"{rule}_{i}_{int(good)}") for rule, i, c in tests for good in (True, False)],
    ))
    strata = max(1, counts.count())
    rows = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"), F.col(f"{rule}_{i}_1").alias("good"), F.col(f"{rule}_{i}_0").alias("bad"))
        for rule, i, c in tests
    ]))
    tested = counts.select("stratum", "n", rows.alias("t")).select("stratum", "n", "t.*")
    safe = binomial_tail(F.col("n"), F.col("good"), F.lit(allowed / len(RULES))) <= doubt / strata / len(RULES)
    gain = F.struct((F.col("bad") - F.col("good")).alias("gain"), F.col("cutoff"))
    best = tested.where(safe & (F.col("bad") > F.col("good"))).groupBy("stratum")
    return best.agg(*[F.max(F.when(F.col("rule") == rule, gain)).getField("cutoff").alias(f"max_{rule}") for rule in RULES])


def judge(measured: DataFrame, labels: DataFrame, stratum: str = "lang", allowed: float = 0.05, doubt: float = 0.05) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with their ``text_measures``.

    ``labels`` (``doc_id``, ``quality``): 1 marks a good document, 0 a bad one;
    contradicting and null labels aren't used.  Documents that fail the base
    rules take no part in the choice of cutoffs.  A stratum without a safe
    cutoff rejects nothing beyond the base rules; a null stratum is one of its
    own.  The measures are stored once and used for the choice and the verdict.
    """
    measured = measured.drop("good", "base_failed", "kept").withColumn("_stratum", F.coalesce(F.col(stratum).cast("string"), F.lit("")))
    measured = checkpoint(measured.withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words"))))
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"), F.max("quality").alias("_most"))
    known = known.where("good or _most < 1").select("doc_id", "good")
    labelled = measured.where("not base_failed").join(known, "doc_id")
    cutoffs = small(checkpoint(safe_cutoffs(labelled, "_stratum", allowed, doubt)))
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(_share(rule) > F.col(f"max_{rule}"), F.lit(False))
    judged = measured.join(cutoffs, F.col("_stratum") == F.col("stratum"), "left")
    return judged.select(*[c for c in measured.columns if c != "_stratum"], (~F.col("base_failed") & ~rejected).alias("kept"))
