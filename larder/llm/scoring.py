"""Text likelihood scoring with a self-attention model and a word unigram baseline.

Both tokenize a text into ASCII-lowercased words followed by an end token. The attention model
operates on the words' subword ids with a hierarchical softmax. It predicts the next piece's group,
an alphabetical range of pieces, and then its class within the group. Common pieces have their own
class, and rare pieces share one in proportion to corpus frequency. This gives an exact distribution
over the vocabulary at the cost of two small softmaxes.

Training warms up on a bounded sample. Each task then trains on the full text of all its documents,
and Spark averages the updates across tasks.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from larder.llm.attention import (
    NUM_CLASSES,
    NUM_GROUPS,
    PAD_TOKEN_ID,
    SLOTS_PER_GROUP,
    STRIDE,
    WINDOW,
    Pass,
    Trainer,
    Weights,
    iter_batches,
    init_weights,
    build_windows,
)
from larder.llm.frames import (
    deterministic_uniform,
    flat_map_texts,
    checkpoint_and_cleanup,
    make_text_udf,
    unique_column_name,
    valid_utf8_text,
    with_lookup_fields,
)
from larder.llm.pieces import CHUNK_BYTES, Vocabulary
from larder.llm.words import (
    Words,
    chunks,
    from_bytes,
    to_list_array,
    lengths_to_offsets,
    to_bytes,
)

# The end token is represented by the empty word, which cannot occur in a text.
END = b""
MAX_COMMON_WORD_BYTES = 32
# Chunks in a block share a dictionary, so each word is counted, looked up and encoded once.
BLOCK_CHUNKS = 10
BLOCK_LIMITS = {"max_bytes": BLOCK_CHUNKS * CHUNK_BYTES, "max_rows": 1 << 15}
ENCODING_BATCH_WORDS = 1 << 17
# Does not affect scores, so it can exceed the training batch size to reduce call overhead.
SCORING_BATCH_WINDOWS = 128


class WordCounts(NamedTuple):
    """The full token count table, plus a bounded copy of the most common tokens for each task."""

    table: DataFrame
    common: pa.Table
    tokens: int
    distinct: int
    texts: int


class AttentionModel(NamedTuple):
    vocabulary: Vocabulary
    classes: np.ndarray
    log_share_in_class: np.ndarray
    weights: Weights

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text delimited by `offsets`, end token included."""
        windows, counts = _build_token_windows(self.vocabulary, ids, offsets)
        sums = []
        for batch in iter_batches(windows, SCORING_BATCH_WINDOWS):
            targets = batch[:, STRIDE + 1 :]
            in_class_log_probs = self.log_share_in_class[targets] * (
                targets != PAD_TOKEN_ID
            )
            class_log_probs = Pass(
                self.weights, self.classes, batch
            ).log_probabilities()
            sums.append((class_log_probs + in_class_log_probs) @ np.ones(STRIDE))
        return np.add.reduceat(
            np.concatenate(sums), lengths_to_offsets(counts)[:-1]
        ) / math.log(10)


class EncodedBlock:
    """Dictionary-encoded text chunks, with their distinct `words` and each word's subword ids."""

    def __init__(self, text_chunks: list[pa.Array], vocabulary: Vocabulary):
        encoded, self._offsets = [], []
        for texts in text_chunks:
            words = Words.of(texts, lower=True)
            encoded.append(words.to_arrow().dictionary_encode())
            self._offsets.append(words.offsets)
        self._coded = pa.chunked_array(encoded).unify_dictionaries().chunks
        self.words = self._coded[0].dictionary
        self._packed_ids = _packed_ids(vocabulary, self.words)

    def __iter__(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each chunk's indices into `words` and subword ids, both with per-text offsets."""
        for chunk, offsets in zip(self._coded, self._offsets):
            packed, byte_offsets = to_bytes(self._packed_ids.take(chunk.indices))
            yield chunk.indices.to_numpy(), offsets, packed.view(
                np.int32
            ), byte_offsets[offsets] // 4


def count_words(documents: DataFrame, max_common_words: int = 1 << 18) -> WordCounts:
    """Count all tokens in the corpus. Null texts count as empty, and duplicate rows each count."""

    def count_batch(batch: pa.RecordBatch) -> list:
        tokenized = [
            Words.of(texts, lower=True).to_arrow()
            for texts in _split_into_chunks(batch["text"])
        ]
        words, counts = pa.chunked_array(tokenized).value_counts().flatten()
        return [
            pa.concat_arrays([words, pa.array([END])]),
            np.append(counts, len(batch)),
        ]

    texts = documents.select(valid_utf8_text())
    partial = flat_map_texts(
        texts, count_batch, "word binary, count long", **BLOCK_LIMITS
    )
    table = checkpoint_and_cleanup(
        partial.groupBy("word").agg(F.sum("count").alias("count"))
    )
    count_bucket = floor(4 * log2("count"))
    end_count = F.sum(when(col("word") == END, col("count")).otherwise(0))
    histogram = (
        table.groupBy(count_bucket).agg(count("*"), F.sum("count"), end_count).collect()
    )
    buckets, distinct, tokens, texts = (
        np.array(sorted(histogram)[::-1], np.int64).reshape(-1, 4).T
    )
    is_common = count_bucket.isin(
        buckets[distinct.cumsum() <= max_common_words].tolist()
    )
    common = table.filter(
        is_common & (length("word") <= MAX_COMMON_WORD_BYTES)
    ).toArrow()
    totals = (int(column.sum()) for column in (tokens, distinct, texts))
    return WordCounts(table, common.combine_chunks(), *totals)


def fit_attention(
    documents: DataFrame,
    counts: WordCounts,
    vocabulary: Vocabulary,
    warm_up_windows: int = 60_000,
) -> AttentionModel:
    """Train the attention model on the documents that `counts` was computed from.

    Piece frequencies use all their words. The network warms up on at most `warm_up_windows` windows
    so that all tasks start from the same state, then trains on every window of every document.
    """
    frequencies = _count_pieces(counts, vocabulary) + 0.5
    classes = _assign_piece_classes(vocabulary, frequencies)
    class_totals = np.bincount(classes, frequencies, NUM_CLASSES)
    trainer = Trainer(
        init_weights(len(classes), class_totals / class_totals.sum()), classes
    )

    def unpack_windows(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [batch["ids"].flatten().to_numpy().reshape(-1, WINDOW + 1)]

    def encode_windows(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return _training_windows(batch["text"], vocabulary)

    texts = documents.select(
        valid_utf8_text(), deterministic_uniform("doc_id", "text").alias("draw")
    )
    fraction = warm_up_windows * STRIDE / max(counts.tokens + STRIDE * counts.texts, 1)
    sample = _sample_windows(
        texts.filter(col("draw") < fraction), vocabulary, warm_up_windows
    )
    trainer = _train_distributed(
        _train_distributed(trainer, sample, unpack_windows), texts, encode_windows
    )
    in_class_log_probs = np.log(frequencies / class_totals[classes])
    return AttentionModel(vocabulary, classes, in_class_log_probs, trainer.weights)


def score_documents(
    documents: DataFrame, counts: WordCounts, model: AttentionModel
) -> DataFrame:
    """Replace `text` with the log10 probability of the full text under each model.

    `score` comes from the attention model, over `n_pieces` subwords plus the end token.
    `base_score` comes from the add-one smoothed unigram model, over `n_tokens` tokens, of which
    `n_known` were seen in training.

    A null text is scored as empty, on its end token alone. Scores depend only on the text, so
    identical texts tie, and duplicate rows are preserved. With an empty training set, every token
    is unknown and `base_score` is 0. Existing columns with the output names are overwritten, and
    empty input gives empty output.
    """
    common, end_count = counts.common, counts.texts
    log_total = math.log10(counts.tokens + counts.distinct + 1)

    def score_chunks(block: EncodedBlock) -> Iterator[list]:
        common_counts = common["count"].take(
            pc.index_in(block.words, value_set=common["word"])
        )
        word_log_counts = np.log10(common_counts.fill_null(0).to_numpy() + 1.0)
        for word_idx, word_offsets, ids, offsets in block:
            log_counts = word_log_counts[word_idx]
            n_words = np.diff(word_offsets)
            text_idx = np.repeat(np.arange(len(n_words)), n_words)
            rare = np.flatnonzero(log_counts == 0)
            yield [
                n_words + 1,
                np.diff(offsets),
                model.log10_probabilities(ids, offsets),
                np.bincount(text_idx, log_counts, len(n_words))
                + math.log10(end_count + 1),
                to_list_array(
                    np.searchsorted(rare, word_offsets),
                    block.words.take(word_idx[rare]),
                ),
            ]

    def score_texts(texts: pa.Array) -> list:
        columns = zip(
            *score_chunks(EncodedBlock(_split_into_chunks(texts), model.vocabulary))
        )
        return [pa.chunked_array(parts).combine_chunks() for parts in columns]

    schema = (
        "n_tokens long, n_pieces long, score double, logs double, rare array<binary>"
    )
    row_id_col = unique_column_name(documents, "_row")
    partial_col = unique_column_name(documents, "_own")
    scores = make_text_udf(score_texts, schema, **BLOCK_LIMITS)(valid_utf8_text())
    # Checkpoint to keep the row ids stable across task retries.
    indexed = documents.withColumns(
        {partial_col: scores, row_id_col: monotonically_increasing_id()}
    )
    scored = checkpoint_and_cleanup(indexed.drop("text"))
    rare = scored.select(
        col(row_id_col).alias("key"), explode(f"{partial_col}.rare").alias("word")
    )
    rare_counts = rare.join(counts.table.hint("merge"), "word").groupBy("key")
    sums = rare_counts.agg(
        expr("count(*) AS known"), expr("sum(log10(count + 1)) AS logs")
    )

    def finalize_scores(rare_stats: Column) -> Column:
        partial = col(partial_col)
        n_unknown = (
            F.size(partial.rare)
            - coalesce(rare_stats.known, lit(0))
            + int(end_count == 0)
        )
        log_count_sum = partial.logs + coalesce(rare_stats.logs, lit(0.0))
        return struct(
            partial.n_tokens.alias("n_tokens"),
            (partial.n_tokens - n_unknown).alias("n_known"),
            (log_count_sum - partial.n_tokens * log_total).alias("base_score"),
            partial.n_pieces.alias("n_pieces"),
            partial.score.alias("score"),
        )

    return with_lookup_fields(scored, col(row_id_col), sums, finalize_scores).drop(
        row_id_col, partial_col
    )


def _split_into_chunks(texts: pa.Array) -> list[pa.Array]:
    return [texts[chunk] for chunk in chunks(texts, CHUNK_BYTES)]


def _encode_words(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened subword ids of all words and each word's offset into them."""
    prefixed = pc.binary_join_element_wise(b" ", words, b"")
    return vocabulary.encode_words(prefixed, pa.array(np.arange(len(words))))


def _packed_ids(vocabulary: Vocabulary, words: pa.Array) -> pa.BinaryArray:
    """Pack each word's subword ids into a binary value."""
    slices = chunks(words, max_rows=ENCODING_BATCH_WORDS)
    encoded = (_encode_words(vocabulary, words[chunk]) for chunk in slices)
    packed = [from_bytes(ids, 4 * offsets) for ids, offsets in encoded]
    return pa.chunked_array(packed, pa.binary()).combine_chunks()


def _build_token_windows(
    vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray
) -> tuple:
    return build_windows(ids, offsets, vocabulary.begin_id, vocabulary.end_id)


def _sum_to_dense_vector(partial: DataFrame, size: int) -> np.ndarray:
    """Sum sparse (index, value) rows into a dense vector."""
    table = partial.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(
        table["index"].to_numpy(), table["value"].to_numpy(), size
    ).astype(float)


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    index = np.flatnonzero(vector)
    return pa.record_batch({"index": index, "value": vector[index].astype(np.float64)})


def _count_pieces(counts: WordCounts, vocabulary: Vocabulary) -> np.ndarray:
    """Count piece occurrences in the training data, encoding each distinct word only once."""
    size = len(vocabulary.surfaces)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size)
        for batch in batches:
            ids, offsets = _encode_words(vocabulary, batch["word"])
            totals += np.bincount(
                ids, np.repeat(batch["count"].to_numpy(), np.diff(offsets)), size
            )
        yield _to_sparse_batch(totals)

    words = counts.table.filter(col("word") != END)
    frequencies = _sum_to_dense_vector(
        words.mapInArrow(count_partition, "index long, value double"), size
    )
    frequencies[vocabulary.end_id] = counts.texts
    return frequencies


def _assign_piece_classes(
    vocabulary: Vocabulary, frequencies: np.ndarray
) -> np.ndarray:
    """Assign each piece a class: a group by alphabetical order, a slot by descending frequency."""
    alphabetical = np.array(
        sorted(range(len(frequencies)), key=vocabulary.surfaces.__getitem__)
    )
    groups = _equal_mass_bins(frequencies[alphabetical], NUM_GROUPS)
    classes = np.empty(len(frequencies), np.int64)
    for group in np.unique(groups):
        members = alphabetical[groups == group]
        members = members[np.argsort(-frequencies[members], stable=True)]
        classes[members] = group * SLOTS_PER_GROUP + _equal_mass_bins(
            frequencies[members], SLOTS_PER_GROUP
        )
    return classes


def _equal_mass_bins(masses: np.ndarray, n_bins: int) -> np.ndarray:
    """Assign each element to one of at most `n_bins` contiguous bins of roughly equal mass."""
    bin_ids = []
    bin_id = 0
    bin_mass = 0.0
    remaining = masses.sum()
    for mass in masses.tolist():
        if (
            bin_mass
            and bin_id < n_bins - 1
            and bin_mass + mass / 2 > remaining / (n_bins - bin_id)
        ):
            bin_id, bin_mass, remaining = bin_id + 1, 0.0, remaining - bin_mass
        bin_mass += mass
        bin_ids.append(bin_id)
    return np.array(bin_ids)


def _training_windows(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """Yield all training windows by chunk. Each piece and end token is a target exactly once."""
    text_chunks = _split_into_chunks(texts)
    for i in range(0, len(text_chunks), BLOCK_CHUNKS):
        for _, _, ids, offsets in EncodedBlock(
            text_chunks[i : i + BLOCK_CHUNKS], vocabulary
        ):
            yield _build_token_windows(vocabulary, ids, offsets)[0]


def _sample_windows(texts: DataFrame, vocabulary: Vocabulary, limit: int) -> DataFrame:
    """Sample at most `limit` windows by hash into a single partition."""

    def extract_windows(batch: pa.RecordBatch) -> list:
        windows = np.concatenate(list(_training_windows(batch["text"], vocabulary)))
        return [
            to_list_array(np.arange(len(windows) + 1) * (WINDOW + 1), windows.ravel())
        ]

    windows = flat_map_texts(texts, extract_windows, "ids array<int>")
    return windows.withColumn("hash", xxhash64("ids")).orderBy("hash").limit(limit)


def _train_distributed(
    start: Trainer, rows: DataFrame, get_windows: Callable
) -> Trainer:
    """Train a model replica per partition and average the updates, weighted by window count."""
    weights_template = start.weights
    classes = start.classes
    state = start.state

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(weights_template, classes, state)
        n_windows = 0
        for batch in batches:
            for windows in get_windows(batch):
                trainer.learn(windows)
                n_windows += len(windows)
        yield _to_sparse_batch(n_windows * np.append(trainer.state - state, 1.0))

    total = _sum_to_dense_vector(
        rows.mapInArrow(train_partition, "index long, value double"), len(state) + 1
    )
    return Trainer(weights_template, classes, state + total[:-1] / max(total[-1], 1))
