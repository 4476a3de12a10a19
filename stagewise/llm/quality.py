"""Quality rules whose cutoffs keep the share of wrongly rejected documents low.

Each rule compares one measure of a text with a cutoff.  Cutoffs come from
labelled documents: one sequence of steps lowers the cutoffs one after another,
and every stratum (language) follows it for as long as the exact binomial bound
guarantees that all cutoffs so far together reject good documents no more often
than allowed.  As each step rejects what the one before it did, and the first
unsafe one ends the sequence, only the strata share the error level.  Steps whose
hits are mostly junk come first; documents labelled good have no say in their order,
which keeps the bound exact.

A stratum with too few labels gets no cutoff and loses nothing to the rules: at
2% and an error level of 5%, four strata need 217 good labels each.

Everything runs as DataFrame expressions.  Measures are computed once, in one
pass over whole texts without a shuffle; labels meet the narrow table of
measures only.

Defined cases: a null text measures like an empty one and fails the base rule
for having too few words; a null stratum is a stratum of its own; documents
labelled more than once count once for each row of theirs, and as good only if
no label says otherwise; without labels only the base rule decides; columns named
like added ones are replaced, and names with a leading underscore are reserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stagewise.llm.tables import written

#: Shares that are tried as cutoffs, for every rule.
CUTOFFS = (0.05, 0.1, 0.2, 0.3, 0.5, 0.8)
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: The table of cutoffs has one row per stratum and is broadcast up to this size.
MAX_STRATA = 10_000

#: Measures that rules compare with their cutoffs, from the columns of ``measure``.
RULES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "shout_share": "n_shouts / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}
BASE_FAILED = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"


def _repeat_words() -> tuple[Column, Column, Column]:
    """Steps to the number of words in windows that occur at least twice:
    windows by hash, places of repeated ones, words that those cover."""
    by_hash = F.expr("sort_array(transform(_windows, (h, i) -> struct(h, i)))")
    # Places of windows with an equal neighbour in hash order.
    repeated = """
        sort_array(filter(
            transform(_by_hash, (w, k) -> if(
                w.h <=> get(_by_hash, k - 1).h or w.h <=> get(_by_hash, k + 1).h, w.i, null)),
            i -> i is not null))
    """
    covered = f"""
        aggregate(
            transform(_at, (i, k) -> least({WINDOW}, coalesce(get(_at, k + 1) - i, {WINDOW}))),
            0L, (total, n) -> total + n)
    """
    return by_hash, F.expr(repeated), F.expr(covered)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines
    and n_shouts (words ending in ``!!``) of each whole text."""
    by_hash, repeated, covered = _repeat_words()
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n_windows = F.expr(f"size(_words) - {WINDOW - 1}")
    windows = F.expr(
        f"transform(sequence(1, size(_word_hashes) - {WINDOW - 1}), i -> xxhash64(slice(_word_hashes, i, {WINDOW})))"
    )
    none = F.expr("cast(array() as array<bigint>)")
    return (
        docs.withColumns({"_words": F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), "_lines": lines})
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_shouts": F.regexp_count(text, F.lit(r"!!(?=[\x20\x09-\x0D]|$)")).cast("long"),
                "_word_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
            }
        )
        .withColumn("_windows", F.when(n_windows > 0, windows).otherwise(none))
        .drop("_words", "_lines", "_word_hashes")
        # Most texts repeat nothing, which a hash set tells without sorting.
        .withColumn("_repeats", F.size(F.array_distinct("_windows")) < F.size("_windows"))
        .withColumn("_windows", F.when(F.col("_repeats"), F.col("_windows")).otherwise(none))
        .withColumn("_by_hash", by_hash)
        .withColumn("_at", repeated)
        .withColumn("n_repeat_words", covered)
        .drop("_windows", "_repeats", "_by_hash", "_at")
    )


def _at_most(k: str, n: str, p: str) -> str:
    """SQL for P(X <= k) of a binomial X with n trials: the exact sum of its
    terms, each from the one above it, led by the logarithm of the largest."""
    log_term = f"""
        aggregate(sequence(0, {k}), 0D, (s, j) -> if(j = 0, s, s + ln(({n} - j + 1) / j)))
        + {k} * ln({p}) + ({n} - {k}) * ln(1 - {p})
    """
    ratios = f"""
        aggregate(sequence({k}, 0, -1), struct(1D as term, 0D as total),
            (a, j) -> struct(
                a.term * j * (1 - {p}) / (({n} - j + 1) * {p}) as term, a.total + a.term as total),
            a -> a.total)
    """
    return f"exp({log_term}) * {ratios}"


def _steps(shares: DataFrame, labelled: DataFrame) -> list[tuple[str, float]]:
    """(rule, cutoff) in the order of testing: by the share of known junk among the
    documents not labelled good that the cutoff would reject beyond the base rule."""
    # The base rule already rejects what repeats more than its own limit.
    steps = [
        (rule, cutoff)
        for cutoff in sorted(CUTOFFS, reverse=True)
        for rule in RULES
        if rule != "repeat_share" or 100 * cutoff < MAX_REPEAT_PERCENT
    ]

    def hits(rows: DataFrame) -> list[Row]:
        rejected = (F.count_if(F.col(rule) > cutoff).alias(f"_{i}") for i, (rule, cutoff) in enumerate(steps))
        return rows.where("not base_failed").groupBy("_good").agg(*rejected).collect()

    everywhere = hits(shares.withColumn("_good", F.lit(None)))
    by_label = {row["_good"]: row[1:] for row in hits(labelled)}
    none = [0] * len(steps)
    total = everywhere[0][1:] if everywhere else none
    good, junk = by_label.get(1, none), by_label.get(0, none)
    # Cutoffs that hit nothing cost nothing, so they come early; of equals, the one that finds more junk.
    found = {step: ((junk[i] + 1) / (total[i] - good[i] + 1), junk[i]) for i, step in enumerate(steps)}
    return sorted(steps, key=found.get, reverse=True)


def choose_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.02,
    error_level: float = 0.05,
) -> DataFrame:
    """One row per stratum: the cutoff of each rule (null: none is safe).

    With probability 1 - ``error_level``, all the rules together reject at most
    ``max_false_rejection`` of the good documents of every stratum.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("_good"))
    shares = measured.select(
        "doc_id",
        F.col(stratum_col).alias("stratum"),
        F.expr(BASE_FAILED).alias("base_failed"),
        *(F.expr(e).alias(r) for r, e in RULES.items()),
    )
    labelled = shares.join(known, "doc_id")
    steps = _steps(shares, labelled)
    # The first step that rejects a document; all later ones do too.
    first = F.coalesce(*(F.when(F.col(rule) > cutoff, i) for i, (rule, cutoff) in enumerate(steps)))
    counts = (
        labelled.where("_good = 1")
        .withColumn("_first", first)
        .groupBy("stratum")
        .agg(F.count("*").alias("n"), *(F.count_if(F.col("_first") <= i).alias(f"_{i}") for i in range(len(steps))))
    )
    strata = counts.agg(F.count("*").alias("_strata"))
    share = f"{max_false_rejection}D"
    # From the mean upwards the bound cannot hold, so only small k are summed.  It
    # grows with k, so no step after an unsafe one is safe.
    safe = F.expr(f"if(k >= n * {share}, false, {_at_most('k', 'n', share)} <= {error_level}D / _strata)")
    tried = F.explode(
        F.array(
            *(
                F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"_{i}").alias("k"))
                for i, (rule, cutoff) in enumerate(steps)
            )
        )
    )
    return (
        counts.crossJoin(F.broadcast(strata))
        .select("stratum", "n", "_strata", tried.alias("test"))
        .select("stratum", "n", "_strata", "test.*")
        .groupBy("stratum")
        .agg(
            *(
                F.min(F.when((F.col("rule") == rule) & safe, F.col("cutoff"))).alias(f"max_{rule}")
                for rule in RULES
            )
        )
    )


def judge(measured: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Adds base_failed and kept; no row is dropped."""
    cutoffs = cutoffs.limit(MAX_STRATA + 1)
    if cutoffs.count() > MAX_STRATA:
        raise ValueError(f"more than {MAX_STRATA} strata; use a coarser column")
    passes = [F.expr(f"coalesce({measure} <= _cutoffs.max_{rule}, true)") for rule, measure in RULES.items()]
    kept = ~F.col("base_failed")
    for rule_passes in passes:
        kept &= rule_passes
    return (
        measured.join(
            F.broadcast(cutoffs.select(F.struct("*").alias("_cutoffs"))),
            F.col(stratum_col).eqNullSafe(F.col("_cutoffs.stratum")),
            "left",
        )
        .withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn("kept", kept)
        .drop("_cutoffs")
    )


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum_col: str = "lang", **risk: float) -> DataFrame:
    """All columns of ``docs`` but null-safe strata and measures added, base_failed
    and kept.  ``docs`` has doc_id, text and the stratum's column."""
    measured = written(measure(docs), "quality-measures")
    return judge(measured, written(choose_cutoffs(measured, labels, stratum_col, **risk), "quality-cutoffs"), stratum_col)
