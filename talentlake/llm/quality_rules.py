"""Quality rules whose cutoffs are certified to reject few good documents.

Each document gets a few statistics. Two fixed rules reject documents that are short or
mostly repeat themselves. Further rules reject a document when a statistic lies above a
cutoff, and these cutoffs are learned for each stratum (here: language) from labelled
documents:

- The rules are tested together, with one cutoff for all, from the loosest to the
  strictest. A cutoff passes if the exact binomial bound on the share of good documents
  that any of the rules rejects stays within the allowed risk; the first failure ends the
  test, so testing many cutoffs needs no correction.
- Where good documents break one rule often, the others can still be used without it:
  each smaller set of rules is tested in the same way. The chance of a wrong certificate
  is divided among strata and sets (Bonferroni), and nearly all of it goes to the full
  set, so that few labels are enough.
- Of all that passes, the set and cutoff with the largest gap between the rejected shares
  of poor and of good documents are used. Without any, no rule rejects anything there.

So with probability `confidence`, the cutoffs together reject at most `risk` of the good
documents of every stratum. Everything is made of built-in column functions.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from talentlake.llm.text import whole_text, words

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Shares that more of which is worse, and the cutoffs to choose from.
RULES = {
    "symbols": "n_symbols / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
}
CUTOFFS = (1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05, 0.02)
RULE_SETS = [" ".join(names) for n in range(len(RULES), 0, -1) for names in itertools.combinations(RULES, n)]
SMALLER_SETS_SHARE = 0.1  # of the chance of a wrong certificate


def _let(value: Column, then) -> Column:
    """`then(value)` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def repeated_word_count(listed: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the list.

    Each window becomes one number: the leading part of its hash, then its position.
    After sorting, equal windows are neighbours.
    """
    def count(w: Column) -> Column:
        n = F.size(w).cast("long")

        def numbered(i: Column) -> Column:
            h = F.shiftrightunsigned(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), 2)
            return h - h % n + i

        def repeated(s: Column) -> Column:
            def alike(x: Column, i: Column) -> Column:
                return (F.coalesce(F.get(s, i - 1), F.lit(-1)) >= x - x % n) | (
                    F.coalesce(F.get(s, i + 1) - F.get(s, i + 1) % n, F.lit(-1)) == x - x % n)
            return F.sort_array(F.transform(F.filter(s, alike), lambda x: x % n))

        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), numbered)
        start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
        return F.when(F.size(w) < 3, F.lit(0).cast("long")).otherwise(F.aggregate(
            _let(F.sort_array(windows), repeated), start,
            lambda a, i: F.struct((i + 3).alias("end"), (a["total"] + i + 3 - F.greatest(i, a["end"])).alias("total")),
            lambda a: a["total"]))

    return _let(listed, count)


def repeated_line_count(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    stratum_col: str = "lang") -> DataFrame:
    """One row per document: id, `stratum` and the statistics of its whole text; null has no words."""
    text = whole_text(F.col(text_col))
    listed = docs.select(F.col(id_col), F.col(stratum_col).cast("string").alias("stratum"), text.alias("whole"),
                         words(text).alias("listed"))
    return listed.select(
        id_col, "stratum", F.size("listed").cast("long").alias("n_words"),
        F.length(F.array_join("listed", "")).cast("long").alias("word_chars"),
        F.regexp_count("whole", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_line_count(F.col("whole")).alias("n_dup_lines"),
        repeated_word_count(F.col("listed")).alias("n_repeat_words"),
        F.regexp_count("whole", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """The probability of at most `k` successes in `n` trials of chance `p`, summed term by term."""
    odds = p / (1 - p)
    first = F.struct((n * F.log(F.lit(1 - p))).alias("term"), F.exp(n * F.log(F.lit(1 - p))).alias("sum"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((n - i + 1) / i * odds)
        return F.struct(term.alias("term"), (a["sum"] + F.exp(term)).alias("sum"))

    return F.when(k == 0, first["sum"]).otherwise(
        F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))), first, add, lambda a: a["sum"]))


def certified_cutoffs(labelled: DataFrame, risk: float = 0.03, confidence: float = 0.95) -> DataFrame:
    """The cutoffs to use: `stratum`, `rule` and `cutoff`, from statistics with a `good` flag.

    Documents that fail the fixed rules count neither way, nor do those without a label.
    """
    tested = labelled.where(F.col("good").isNotNull() & ~base_failed())
    worst = F.explode(F.create_map(*[x for names in RULE_SETS for x in (
        F.lit(names), F.array_max(F.array(*[F.expr(RULES[name]) for name in names.split()])))]))
    above = [F.sum((F.col("value") > c).cast("long")).alias(f"above_{i}") for i, c in enumerate(CUTOFFS)]
    counts = tested.select("stratum", "good", worst).groupBy("stratum", "key", "good").agg(F.count("*").alias("n"), *above)
    steps = F.posexplode(F.array(*[F.struct(F.lit(c).alias("cutoff"), F.col(f"above_{i}").alias("above"))
                                   for i, c in enumerate(CUTOFFS)])).alias("step", "at")
    count = lambda good, value: F.coalesce(F.max(F.when(F.col("good") == good, value)), F.lit(0).cast("long"))
    by_cutoff = counts.select("stratum", "key", "good", "n", steps).groupBy("stratum", "key", "step", "at.cutoff").agg(
        count(True, F.col("n")).alias("good"), count(True, F.col("at.above")).alias("lost"),
        count(False, F.col("n")).alias("poor"), count(False, F.col("at.above")).alias("caught"))
    strata = tested.select(F.count_distinct(F.coalesce("stratum", F.lit(""))).alias("strata"))
    weight = F.when(F.col("key") == RULE_SETS[0], 1 - SMALLER_SETS_SHARE).otherwise(
        SMALLER_SETS_SHARE / (len(RULE_SETS) - 1))
    judged = by_cutoff.crossJoin(F.broadcast(strata)).withColumn(  # a single row
        "passes", F.when(F.col("lost") < risk * F.col("good"), binomial_tail(F.col("good"), F.col("lost"), risk)
                         <= (1 - confidence) * weight / F.col("strata")).otherwise(False))
    looser = Window.partitionBy("stratum", "key").orderBy("step")
    gap = F.col("caught") / F.greatest("poor", F.lit(1)) - F.col("lost") / F.col("good")
    names = F.split("key", " ")
    # Of equal gaps, the loosest cutoff with the most rules.
    best = F.max(F.struct(gap, -F.col("step"), F.size(names), names.alias("rules"), "cutoff"))
    return judged.withColumn("passes", F.min("passes").over(looser)).where("passes").groupBy("stratum").agg(
        best.alias("best")).select("stratum", F.explode("best.rules").alias("rule"), "best.cutoff")


def judge(docs: DataFrame, labels: DataFrame, risk: float = 0.03, confidence: float = 0.95, id_col: str = "doc_id",
          text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """One row per document: its statistics, `base_failed`, `broken_rules` and `kept`.

    `labels` has the id and `quality`, 1 for good documents and 0 for poor ones. Null
    texts have no words and fail; a null stratum is one of its own.
    """
    statistics = text_statistics(docs, id_col, text_col, stratum_col).checkpoint()
    known = labels.where(F.col("quality").isNotNull()).groupBy(id_col).agg((F.min("quality") > 0).alias("good"))
    cutoffs = certified_cutoffs(statistics.join(known, id_col), risk, confidence)
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("of")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    broken = F.array_compact(F.array(*[
        F.when(F.expr(share) > F.col("cutoffs")[name], F.lit(name)) for name, share in RULES.items()]))
    # One row per stratum.
    return statistics.join(F.broadcast(by_stratum), F.col("stratum").eqNullSafe(F.col("of")), "left").withColumns(
        {"base_failed": base_failed(), "broken_rules": broken}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)).drop("of", "cutoffs", "stratum")
