"""Quality rules with a bounded false rejection rate, using only built-in DataFrame functions.

The labelled documents of each stratum are split into a training set and a holdout. The training
set yields candidate cutoffs for all rules jointly, ordered from lenient to strict. Each candidate's
false rejection rate is then checked on the holdout with an exact binomial test. Testing stops at
the first failure (fixed-sequence testing) and the significance level is divided among the strata
(Bonferroni correction), so the guarantee holds for all passing candidates simultaneously and the
best one can be selected. See Angelopoulos et al., "Learn then Test", 2021.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from larder.llm.frames import (
    deterministic_uniform,
    let,
    checkpoint_and_cleanup,
    unique_column_name,
    with_struct_fields,
)
from larder.llm.words import WORD_PATTERN
from larder.operators.lookup import Lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Each rule is a ratio in [0, 1]. A document is rejected if the ratio exceeds the rule's cutoff.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "non_letters": "n_non_letters / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "long_words": "1 - n_words / greatest(word_chars, 1)",
    "short_words": "n_words / greatest(word_chars, 1)",
}
CUTOFF_STEPS = 200
# One cost per candidate: how many bad documents a rule must reject to offset one false rejection.
FALSE_REJECTION_COSTS = [1_000_000, 256, 64, 16, 4]
HOLDOUT_FRACTION = 2 / 3


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute metrics once, calibrate on the labelled documents and flag all rows. Drops `text`.

    See `with_quality_metrics`, `calibrate` and `with_quality_flags` for columns and edge cases.
    """
    metrics = checkpoint_and_cleanup(with_quality_metrics(documents).drop("text"))
    cutoffs = calibrate(metrics, labels, stratum, max_false_rejection, confidence)
    return with_quality_flags(metrics, cutoffs, stratum)


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the counts used by the rules, and `base_failed` for short or repetitive texts.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts the words covered by repeated trigrams. Null and empty texts get all-zero counts and
    fail. Duplicate rows are preserved, and existing columns with the output names are overwritten.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count_chars(char_class: str) -> Column:
        return length(
            array_join(regexp_extract_all(text, lit(f"{char_class}+"), 0), "")
        )

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(r"[^\p{L}\s\p{M}]"),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    parts = array(regexp_extract_all(text, lit(WORD_PATTERN), 0), lines)
    metrics = with_struct_fields(
        documents, let(parts, lambda x: build_metrics(x[0], x[1]))
    )
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return metrics.withColumn("base_failed", expr(failed))


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return one row per certifiable stratum, with its `cutoffs` and holdout test statistics.

    With probability `confidence`, across all strata simultaneously, the combined rules reject at
    most `max_false_rejection` of the good documents that pass the base check. `labels` has `doc_id`
    and `quality` (1 is good). Null labels are ignored, and conflicting labels resolve to good.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    eligible = metrics.filter("NOT base_failed").select(
        "doc_id", _stratum_key(stratum).alias("stratum"), _rule_ratios().alias("shares")
    )
    labelled = checkpoint_and_cleanup(
        eligible.distinct().join(doc_labels.hint("merge"), "doc_id")
    )
    in_holdout = deterministic_uniform("doc_id") < HOLDOUT_FRACTION
    trials = Lookup(_candidate_cutoffs(labelled.filter(~in_holdout)), "stratum")
    trials = trials.joined_to(labelled.filter(in_holdout)).select("*", inline("ladder"))
    rejected = size(_failed_rules(col("shares"), col("cutoffs"))) > 0
    candidates = checkpoint_and_cleanup(
        trials.groupBy("stratum", "cost", "cutoffs").agg(
            count_if("good").alias("n_good"),
            count_if(col("good") & rejected).alias("false_rejections"),
            count_if(col("good") == rejected).alias("mistakes"),
        )
    )
    alpha = (1 - confidence) / max(candidates.select("stratum").distinct().count(), 1)
    p_value = binomial_tail(col("false_rejections"), col("n_good"), max_false_rejection)
    running_max_p = F.max("p_value").over(
        Window.partitionBy("stratum").orderBy(desc("cost"))
    )
    tested = candidates.withColumn("p_value", p_value).withColumn(
        "passed", running_max_p <= alpha
    )
    test_result = struct("cutoffs", "n_good", "false_rejections", "p_value")
    best = min_by(test_result, struct("mistakes", -col("cost"))).alias("best")
    return (
        tested.filter("passed").groupBy("stratum").agg(best).select("stratum", "best.*")
    )


def with_quality_flags(
    metrics: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add `certified`, `failed_rules` and `kept`, overwriting existing columns with those names.

    A ratio equal to its cutoff passes. Null is treated as its own stratum. A stratum with too few
    labels for the guarantee is not certified, and only the base check applies to it.
    """
    key = unique_column_name(metrics, "_stratum")
    cutoffs_col = unique_column_name(metrics, "_cutoffs")
    lookup = Lookup(
        cutoffs.select(col("stratum").alias(key), col("cutoffs").alias(cutoffs_col)),
        key,
    )
    joined = lookup.joined_to(metrics.withColumn(key, _stratum_key(stratum)), "left")
    failed = _failed_rules(_rule_ratios(), col(cutoffs_col))
    flags = {
        "certified": col(cutoffs_col).isNotNull(),
        "failed_rules": failed,
        "kept": ~col("base_failed") & (size(failed) == 0),
    }
    return joined.withColumns(flags).drop(key, cutoffs_col)


def binomial_tail(successes: Column, trials: Column, prob: float) -> Column:
    """Return the binomial CDF: the probability of at most `successes` in `trials`.

    Terms further than 12 standard deviations plus 40 from the mean are below double precision.
    Omitting them from the sum keeps the cost proportional to the square root of `trials`.
    """
    half_width = 12 * sqrt(trials * prob * (1 - prob)) + 40
    lower = greatest(floor(trials * prob - half_width), lit(0))
    upper = least(ceil(trials * prob + half_width), trials)

    def make_state(term: Column, tail: Column, total: Column) -> Column:
        return struct(term.alias("term"), tail.alias("tail"), total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        next_term = acc.term * (trials - k) / (k + 1) * (prob / (1 - prob))
        tail_term = when(k <= successes, acc.term).otherwise(0.0)
        return make_state(next_term, acc.tail + tail_term, acc.total + acc.term)

    init = make_state(lit(1e-150), lit(0.0), lit(0.0))
    return aggregate(
        sequence(lower, upper), init, add_term, lambda acc: acc.tail / acc.total
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, found by sorting on hash and comparing adjacent entries."""
    starts = sequence(lit(0), size(words) - 3)
    hashes = transform(starts, lambda i: xxhash64(words[i], words[i + 1], words[i + 2]))

    def count_covered_words(trigrams: Column) -> Column:
        duplicates = F.filter(
            sequence(lit(1), size(trigrams) - 1),
            lambda i: trigrams[i].hash == trigrams[i - 1].hash,
        )
        repeat_starts = flatten(
            transform(
                duplicates, lambda i: array(trigrams[i - 1].start, trigrams[i].start)
            )
        )
        positions = transform(
            array_distinct(repeat_starts), lambda i: array(i, i + 1, i + 2)
        )
        return size(array_distinct(flatten(positions)))

    trigrams = sort_array(arrays_zip(hashes.alias("hash"), starts.alias("start")))
    return when(size(words) > 3, let(trigrams, count_covered_words)).otherwise(0)


def _stratum_key(column: str) -> Column:
    """Serialize the stratum as JSON to get a non-null join key."""
    return to_json(array(column))


def _rule_ratios() -> Column:
    return array(*map(expr, RULES.values()))


def _failed_rules(ratios: Column, cutoffs: Column) -> Column:
    names = [
        when(ratios[rule] > cutoffs[rule], name) for rule, name in enumerate(RULES)
    ]
    return array_compact(array(*names))


def _ratios_by_rule(labelled: DataFrame) -> DataFrame:
    """Explode ratios by rule, keeping only the rule with the highest z-score for bad documents.

    This keeps a rule from tightening its cutoff towards the good documents just to reject bad ones
    that another rule already covers.
    """
    columns = [col("shares")[rule] for rule in range(len(RULES))]
    means = array(*map(avg, columns)).alias("means")
    stddevs = array(*map(stddev_pop, columns)).alias("spreads")
    good_stats = Lookup(
        labelled.filter("good").groupBy("stratum").agg(means, stddevs), "stratum"
    )
    z_score = f"round((share - means[rule]) / (spreads[rule] + 1 / {CUTOFF_STEPS}), 6)"
    top_rule = expr(
        f"array_max(transform(shares, (share, rule) -> struct({z_score}, rule))).rule"
    )
    scored = good_stats.joined_to(labelled).withColumn("clearest", top_rule)
    ratios = scored.select("*", posexplode("shares").alias("rule", "share"))
    return ratios.filter("good OR rule = clearest")


def _candidate_cutoffs(labelled: DataFrame) -> DataFrame:
    """Select the highest-gain cutoffs per stratum and cost, midway between non-empty bins."""
    histogram = (
        _ratios_by_rule(labelled)
        .groupBy("stratum", "rule", ceil(col("share") * CUTOFF_STEPS).alias("step"))
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    window = Window.partitionBy("stratum", "rule").orderBy(desc("step"))
    splits = histogram.repartition("stratum").select(
        "stratum",
        "rule",
        ((col("step") + lag("step").over(window) - 1) / (2 * CUTOFF_STEPS)).alias(
            "cutoff"
        ),
        (F.sum("good").over(window) - col("good")).alias("lost"),
        (F.sum("bad").over(window) - col("bad")).alias("caught"),
    )
    by_cost = splits.fillna(1.0, "cutoff").withColumn(
        "cost", explode(lit(FALSE_REJECTION_COSTS))
    )
    best = expr("max(struct(caught - cost * lost, cutoff)).cutoff AS cutoff")
    in_rule_order = expr(
        "sort_array(collect_list(struct(rule, cutoff))).cutoff AS cutoffs"
    )
    cutoffs = by_cost.groupBy("stratum", "cost", "rule").agg(best)
    cutoffs = cutoffs.groupBy("stratum", "cost").agg(in_rule_order)
    return cutoffs.groupBy("stratum").agg(
        expr("collect_list(struct(cost, cutoffs)) AS ladder")
    )
