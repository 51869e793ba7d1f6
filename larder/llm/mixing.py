"""Resample sources to target mixture weights using pivotal sampling.

A source's target sets its sampling rate, such as 1.4 copies per document. The integer part is
guaranteed, and the fractional part is the probability of one extra copy. At each step, expected
word count is randomly shifted between two pending documents until one has probability 0 or 1 and
the other carries the remainder (Deville and Tillé, 1998). This preserves both the total and
each document's inclusion probability. Each node of a reduction tree resolves a bounded number of
documents and passes one to the next level, so no task has to hold an entire source.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    to_json,
    when,
    xxhash64,
)

from larder.llm.frames import (
    document_key,
    deterministic_uniform,
    pack_passthrough_columns,
    checkpoint_and_cleanup,
    unpack_passthrough_columns,
    with_lookup_fields,
)
from larder.llm.words import WORD_PATTERN
from larder.operators.lookup import Lookup
from larder.operators.running import sum_before, with_running_measures
from larder.operators.slices import plan_slices

Weights = Mapping[str | None, float] | Sequence[float]


def with_copy_counts(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and `copies`.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a list cycled
    over the sources in code point order, nulls last. The sources share a total of `budget` times
    the corpus word count. Each target is capped at `max_copies` times the source size, and the
    excess is redistributed to the other sources by weight. Each source's last pending document is
    rounded to the nearest copy count, so the source's word count is within half a document of its
    target. The result depends on the rows and the seed, not on row order or partitioning.

    Null is treated as a regular source, and null ids are allowed. Null and empty texts have size 0
    and are sampled at their source's rate. Duplicate rows are sampled together as one document of
    their combined size. Existing output columns are overwritten, and empty input produces empty
    output.
    """
    key = document_key("text", "source")
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    document_sizes = documents.select(
        key.alias("key"), "source", word_count.alias("size")
    )
    sampling_units = document_sizes.groupBy("key", "source", "size").agg(
        F.sum("size").alias("words")
    )
    sampling_units = checkpoint_and_cleanup(
        sampling_units.withColumn("group", to_json(array("source")))
    )
    sources = checkpoint_and_cleanup(
        sampling_units.groupBy("group", "source").agg(
            F.sum("words").alias("source_size")
        )
    )
    targets = _with_target(
        checkpoint_and_cleanup(_with_weight(sources, weights)), budget, max_copies
    )
    units_with_targets = Lookup(
        targets.select("group", "source_size", "target"), "group"
    ).joined_to(sampling_units)
    sampling_plan = _round_copy_counts(units_with_targets.drop("source"), seed, fan_in)
    copy_counts = sampling_plan.select("key", "size", "source_size", "target", "copies")
    return with_lookup_fields(documents, key, copy_counts, lambda row: row)


def mixed(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return each row unchanged, repeated the number of times assigned by `with_copy_counts`."""
    sampling_plan = with_copy_counts(
        pack_passthrough_columns(documents, "source"), weights, **options
    )
    resampled = sampling_plan.withColumn(
        "copy", explode(array_repeat(lit(0), "copies"))
    )
    return unpack_passthrough_columns(resampled, documents)


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        map_args = [
            lit(x) for pair in weights.items() if pair[0] is not None for x in pair
        ]
        weight = when(isnull("source"), weights.get(None)).otherwise(
            create_map(*map_args)[col("source")] if map_args else None
        )
        return sources.withColumn("weight", coalesce(weight.cast("double"), lit(0.0)))
    sort_columns = ["unnamed", "source"]
    keyed_sources = sources.withColumns({"line": lit(0), "unnamed": isnull("source")})
    slices = plan_slices(keyed_sources, lambda df: df.select("line", *sort_columns))
    ranked = with_running_measures(
        keyed_sources, "line", sort_columns, slices, {"rank": sum_before(lit(1))}
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", weight_array[col("rank") % len(weights)])


def _with_target(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add `target`, raising the words per unit of weight until uncapped sources fill the budget."""
    cap = (col("source_size") * max_copies).cast("double")
    scale = 0.0
    while True:
        is_capped = cap <= col("weight") * scale
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))),
        ).first()
        next_scale = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(cap, col("weight") * scale))
        scale = next_scale


def _round_copy_counts(sampling_units: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Add integer `copies` by applying pivotal sampling at each level of the reduction tree."""
    sampling_rate = col("target") / greatest("source_size", lit(1))
    pending = sampling_units.withColumns(
        {"copies": floor(sampling_rate).cast("int"), "chance": sampling_rate % 1}
    )
    resolved = []
    for level in count():
        node_counts = pending.groupBy("group").agg(
            ceil(F.count("*") / fan_in).alias("nodes")
        )
        assigned = Lookup(node_counts, "group").joined_to(pending)
        assigned = assigned.withColumns(
            {
                "node": pmod(xxhash64("key", lit(seed)), "nodes"),
                "draw": deterministic_uniform("key", lit(seed), lit(level)),
            }
        )
        rounded = checkpoint_and_cleanup(
            assigned.groupBy("group", "node").applyInArrow(
                _round_tree_node, assigned.schema
            )
        )
        resolved.append(rounded.filter("chance = 0"))
        pending = rounded.filter("chance != 0").drop("nodes")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, resolved)


def _round_tree_node(node: pa.Table) -> pa.Table:
    """Resolve all but one of a node's documents, largest first so that the remaining one is small."""
    node = node.sort_by([("words", "descending"), ("draw", "ascending")])
    probabilities = pivotal_sample(
        *(node[name].to_pylist() for name in ("chance", "words", "draw"))
    )
    is_root = node["nodes"][0].as_py() == 1
    probabilities = np.round(probabilities) if is_root else np.array(probabilities)
    copies = node["copies"].to_numpy() + (probabilities >= 1)
    node = node.drop_columns(["copies", "chance"]).append_column(
        "copies", pa.array(copies)
    )
    return node.append_column(
        "chance", pa.array(np.where(probabilities >= 1, 0.0, probabilities))
    )


def pivotal_sample(
    probabilities: list[float], sizes: list[int], draws: list[float]
) -> list[float]:
    """Round all but one probability to 0 or 1, preserving expectations and the size-weighted sum."""
    probabilities, pivot = list(probabilities), None
    for current, size in enumerate(sizes):
        if size == 0:
            probabilities[current] = float(draws[current] < probabilities[current])
        elif pivot is None:
            pivot = current
        else:
            pivot_mass = probabilities[pivot] * sizes[pivot]
            mass = pivot_mass + probabilities[current] * size
            min_mass = max(0.0, mass - size)
            max_mass = min(mass, sizes[pivot])
            pivot_gains_mass = (
                min_mass + draws[current] * (max_mass - min_mass) < pivot_mass
            )
            recipient, donor = (
                (pivot, current) if pivot_gains_mass else (current, pivot)
            )
            if mass >= sizes[recipient]:
                probabilities[recipient], pivot, mass = (
                    1.0,
                    donor,
                    mass - sizes[recipient],
                )
            else:
                probabilities[donor], pivot = 0.0, recipient
            probabilities[pivot] = mass / sizes[pivot]
    return probabilities
