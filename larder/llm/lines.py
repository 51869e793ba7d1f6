"""Near-duplicate line removal using only built-in DataFrame functions.

Each line is split into `max_edits + 1` segments, so any near duplicate contains at least one
segment unchanged and at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011).
Segments are indexed by segment number and width, a proxy for line length. Each line probes the
widths and shifts reachable within the edit limit. Candidate generation shuffles only hashes; text
is shuffled only for lines that have a candidate match.

Candidates are verified in a semi join, which stops at a line's first match and never materializes
pairs. Hot index keys are split into slices. Each line probes one slice first, and the rest only if
it is still unmatched, so a large group of near duplicates costs one or two comparisons per line.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from larder.llm.edit_distance import within_edit_distance
from larder.llm.frames import (
    document_key,
    salted_join,
    let,
    with_salt,
    salt_bitmask,
    checkpoint_and_cleanup,
    with_lookup_fields,
    with_group_aggregates,
)
from larder.llm.words import WORD_PATTERN

# Round larger segment widths down to a multiple of WIDTH_STEP so most lines probe only one width.
WIDTH_STEP = 4
MIN_ROUNDED_WIDTH = 16


def deduplicate_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    slice_lines: int = 2048,
) -> DataFrame:
    """Remove each line that is within `max_edits` edits of any earlier line in the corpus.

    Adds `n_lines`, `n_removed`, `removed_lines` (zero-based positions) and `kept_text`. Lines are
    split on line feeds and ordered by `doc_id`, then position. Matching runs against the original
    input, so the earlier line may itself be removed. Lines shorter than `min_length` code points
    match only exact duplicates, and lines with no words are always kept. `slice_lines` affects
    only performance.

    Null text has no lines and stays null. Null ids sort first, and texts with the same id are
    ordered by hash. Duplicate rows count as one document and get the same result. Existing output
    columns are overwritten, and empty input produces empty output.
    """
    if min_length <= max_edits:
        raise ValueError("min_length must exceed max_edits")
    lines = with_salt(_explode_lines(documents), "place")
    distinct_lines = checkpoint_and_cleanup(
        _distinct_lines(lines, max_edits, min_length)
    )
    flagged_lines = salted_join(
        lines,
        checkpoint_and_cleanup(_find_candidate_lines(distinct_lines, max_edits)),
        "hash",
        "check",
    )
    is_first = col("place") == col("earliest")
    candidate = when(
        is_first, struct("line", "entries", _parity_sketch(col("line")).alias("sketch"))
    )
    flagged_lines = flagged_lines.filter(~is_first | isnotnull("entries"))
    flagged_lines = checkpoint_and_cleanup(
        flagged_lines.select("place", candidate.alias("suspect"))
    )

    exact_duplicates = flagged_lines.filter("suspect IS NULL").select("place")
    candidates = flagged_lines.filter("suspect IS NOT NULL").select(
        "place", "suspect.*"
    )
    duplicates = exact_duplicates.union(
        _find_near_duplicates(candidates, max_edits, slice_lines)
    )
    removals_by_document = duplicates.groupBy(
        struct("place.doc_id", "place.digest").alias("key")
    ).agg(sort_array(collect_set("place.position")).alias("positions"))
    return with_lookup_fields(
        documents,
        document_key(),
        checkpoint_and_cleanup(removals_by_document),
        _remove_lines,
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return each line containing a word, with its corpus position (`place`) and two text hashes."""
    keyed_documents = documents.select(document_key().alias("key"), "text")
    lines = keyed_documents.select(
        "key", posexplode(split("text", "\n")).alias("position", "line")
    )
    return lines.filter(col("line").rlike(WORD_PATTERN)).select(
        struct("key.doc_id", "key.digest", "position").alias("place"),
        "line",
        xxhash64("line").alias("hash"),
        F.hash("line").alias("check"),
    )


def _probe_shifts(max_edits: int) -> list[tuple[int, int]]:
    """Return the (segment, shift) pairs to probe. Segment i only needs to match with at most i
    edits to its left and the rest to its right, so it is anchored to the nearer end of the line.
    """
    max_shifts = [min(segment, max_edits - segment) for segment in range(max_edits + 1)]
    return [
        (segment, shift)
        for segment, max_shift in enumerate(max_shifts)
        for shift in range(-max_shift, max_shift + 1)
    ]


def _distinct_lines(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return one row per distinct line and probed width, with its segment hashes."""
    length, width = col("length"), col("width")

    def segment_width(length_delta: int) -> Column:
        base_width = floor((length + length_delta) / (max_edits + 1)).cast("int")
        rounded_width = when(base_width < MIN_ROUNDED_WIDTH, base_width).otherwise(
            base_width - base_width % WIDTH_STEP
        )
        return when(
            length + min(length_delta, 0) >= min_length, rounded_width
        ).otherwise(0)

    def hash_segment(segment: int, shift: int) -> Column:
        is_left_anchored = 2 * segment <= max_edits
        start = (
            width * segment
            if is_left_anchored
            else length - width * (max_edits + 1 - segment)
        )
        segment_text = substring("line", start + shift + 1, width)
        return xxhash64(lit(segment), width, segment_text)

    widths = array_distinct(
        array(*map(segment_width, range(-max_edits, max_edits + 1)))
    )
    line_widths = lines.withColumn("length", F.length("line")).withColumn(
        "width", explode(widths)
    )
    line_widths = line_widths.withColumn("own", width == segment_width(0)).filter(
        "own OR width > 0"
    )
    probe_columns = {
        f"probe_{n}": hash_segment(*probe)
        for n, probe in enumerate(_probe_shifts(max_edits))
    }
    return (
        line_widths.withColumns(probe_columns)
        .groupBy("hash", "check", "width", "own", *probe_columns)
        .agg(
            F.min("place").alias("earliest"), count("*").alias("copies"), salt_bitmask()
        )
    )


def _find_candidate_lines(distinct_lines: DataFrame, max_edits: int) -> DataFrame:
    """Return distinct lines that have exact duplicates or share index `entries` with another line."""
    probes = [
        struct(
            col(f"probe_{n}").alias("entry"),
            (col("own") & (shift == 0)).alias("indexed"),
        )
        for n, (_, shift) in enumerate(_probe_shifts(max_edits))
    ]
    index_hits = with_group_aggregates(
        distinct_lines.filter("width > 0").select("hash", inline(array(*probes))),
        "entry",
        "count(*) AS probes",
        "count_if(indexed) AS crowd",
        spread_by="hash",
        having="crowd > 0 AND probes > 1",
    )
    entries = collect_list(struct("entry", "indexed", "crowd")).alias("entries")
    entries_by_line = index_hits.groupBy("hash").agg(entries)
    candidates = distinct_lines.filter("own").join(
        entries_by_line.hint("merge"), "hash", "left"
    )
    candidates = candidates.filter("copies > 1 OR entries IS NOT NULL")
    return candidates.select("hash", "check", "earliest", "salts", "entries")


def _parity_sketch(line: Column) -> Column:
    """Compute a 64-bit sketch of character count parities. One edit flips at most two bits."""

    def flip_bit(bits: Column, character: Column) -> Column:
        return bits.bitwiseXOR(
            call_function("shiftleft", expr("1L"), F.ascii(character))
        )

    return aggregate(split(line, ""), expr("0L"), flip_bit)


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, slice_lines: int
) -> DataFrame:
    """Return the positions of lines within `max_edits` of an earlier line sharing an index entry."""
    probes = candidates.select(
        "place", "line", "sketch", F.length("line"), inline("entries")
    )
    probes = probes.toDF(
        "place", "line", "sketch", "length", "entry", "indexed", "crowd"
    )
    n_slices = ceil(col("crowd") / slice_lines)
    probes = probes.withColumn("slice", pmod(xxhash64("place"), n_slices))
    index = probes.filter("indexed").toDF(*[f"other_{name}" for name in probes.columns])
    prefilter = expr(
        f"other_place < place AND abs(length - other_length) <= {max_edits}"
        f" AND bit_count(sketch ^ other_sketch) <= {2 * max_edits}"
    )
    is_near_duplicate = when(
        prefilter, within_edit_distance(col("line"), col("other_line"), max_edits)
    )
    join_condition = (
        expr("entry = other_entry AND slice = other_slice") & is_near_duplicate
    )

    def find_matches(df: DataFrame) -> DataFrame:
        return checkpoint_and_cleanup(
            df.join(index.hint("merge"), join_condition, "semi").select("place")
        )

    matches = [find_matches(probes)]
    unmatched = checkpoint_and_cleanup(
        probes.filter(n_slices > 1).join(matches[0].hint("merge"), "place", "anti")
    )
    if not unmatched.isEmpty():
        remaining_slices = array_remove(sequence(lit(0), n_slices - 1), col("slice"))
        matches.append(
            find_matches(unmatched.withColumn("slice", explode(remaining_slices)))
        )
    return reduce(DataFrame.union, matches)


def _remove_lines(found: Column) -> Column:
    removed_positions = coalesce(found.positions, array())

    def join_kept_lines(lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(lines) - 1), removed_positions
        )
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    def build_result(lines: Column) -> Column:
        kept_text = when(size(removed_positions) == 0, col("text")).otherwise(
            join_kept_lines(lines)
        )
        return struct(
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            size(removed_positions).cast("long").alias("n_removed"),
            removed_positions.alias("removed_lines"),
            kept_text.alias("kept_text"),
        )

    return let(split("text", "\n"), build_result)
