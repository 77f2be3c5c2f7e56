"""Byte-level BPE tokenizer that encodes each distinct word in a corpus only once."""

from __future__ import annotations

import base64
import heapq
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.pre_tokens import pre_tokenize
from docmart.llm.support.batches import Columns, make_list_array, map_rows, map_slices
from docmart.llm.support.frames import Corpus, with_struct_fields
from docmart.llm.support.scratch import ScratchStorage
from docmart.llm.support.words import flatten_bytes, from_bytes

# Limits on the count and byte length of broadcast words. They keep the broadcast, including ids, under 100 MB.
MAX_FREQUENT_WORDS = 600_000
MAX_FREQUENT_WORD_BYTES = 30

Ranks = dict[bytes, int]

_RARE_SLOT = -1


def load_ranks(path: str) -> Ranks:
    """Load a rank file from the driver's local filesystem. Each line contains a base64 token and its id."""
    with open(path, "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, rank_file))
        }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some single bytes have no token."
        )
    return ranks


def encode(
    documents: DataFrame,
    ranks: Ranks,
    frequent_words: int = MAX_FREQUENT_WORDS,
    round_trip: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column. Special tokens are encoded as ordinary text, and null or empty text has no ids.

    One shuffle deduplicates the corpus's pre-tokens (words) so that each is encoded once. The ids are then
    joined back to the word positions. The most frequent words would be hot keys, so they use a broadcast
    join; all others are exploded with their positions and use a shuffle join.

    ``round_trip`` also adds the output of ``decode``, without needing a second Python worker per task.
    """
    spark = documents.sparkSession
    corpus = Corpus(documents, doc_id, text)
    scratch = ScratchStorage(spark)
    word_counts = map_slices(
        corpus.texts.select("text"), _count_words, "word string, uses long"
    )
    encoded = map_rows(
        partial(_encode_words, spark.sparkContext.broadcast(ranks)),
        "ids array<int>",
        F.col("word"),
    )
    words = scratch.write(
        word_counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("ids", encoded["ids"])
    )
    frequent = _broadcast_frequent_words(spark, words, frequent_words)

    rare_words = map_slices(
        corpus.texts,
        partial(_extract_rare_words, frequent),
        "row long, position int, word string",
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
    rare_ids = scratch.write(
        rare_words.join(words, "word")
        .repartition("row")
        .groupBy("row")
        .agg(ordered_ids.alias("ids"))
    )
    scratch.release(words)

    def build_result(slots: Column, rare_row: Column) -> Column:
        assemble = partial(
            _assemble_token_ids,
            frequent,
            _broadcast_token_table(spark, ranks) if round_trip else None,
        )
        return map_rows(
            assemble,
            "token_ids array<int>" + ", decoded binary" * round_trip,
            slots,
            rare_row["ids"],
        )

    slots = map_rows(
        partial(_texts_to_slots, frequent), "slots array<int>", corpus.text
    )["slots"]
    return corpus.with_results(rare_ids, build_result, slots)


def decode(encoded: DataFrame, ranks: Ranks, token_ids: str = "token_ids") -> DataFrame:
    """Add a binary ``decoded`` column. A null array is treated as empty; a null or unknown id decodes to U+FFFD.

    The id-to-bytes table is broadcast and looked up within each batch, which preserves token order.
    """
    decode_batch = partial(
        _decode_token_ids, _broadcast_token_table(encoded.sparkSession, ranks)
    )
    return with_struct_fields(
        encoded,
        map_rows(
            decode_batch,
            "decoded binary",
            F.coalesce(token_ids, F.array().cast("array<int>")),
        ),
    )


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one word in O(n log n) by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Linked list of tokens indexed by start offset: each token's end (0 once merged away) and the previous token's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _count_words(batch: pa.RecordBatch) -> Columns:
    words, _ = pre_tokenize(batch["text"])
    return {"word": words.dictionary, "uses": np.bincount(words.indices.to_numpy())}


def _encode_words(ranks: Broadcast, words: pa.Array) -> Columns:
    rank_table = ranks.value
    return {
        "ids": [
            merge_bytes(word, rank_table)
            for word in words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ]
    }


def _broadcast_frequent_words(
    spark: SparkSession, words: DataFrame, limit: int
) -> Broadcast:
    """Broadcast up to ``limit`` short, repeated words with their ids. A histogram sets the cutoff to avoid a large sort."""
    frequency_bin = F.floor(4 * F.log2("uses"))
    eligible = words.filter(
        (F.col("uses") > 1) & (F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    )
    selected_bins, remaining = [], limit
    for bin_id, count in sorted(
        eligible.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (remaining := remaining - count) >= 0:
            selected_bins.append(bin_id)
    top_words = (
        eligible.filter(frequency_bin.isin(selected_bins))
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    return spark.sparkContext.broadcast(
        {name: top_words[name].combine_chunks() for name in ("word", "ids")}
    )


def _lookup_slots(frequent: Broadcast, words: pa.DictionaryArray) -> np.ndarray:
    """Return each word's index in the frequent-word table, or ``_RARE_SLOT`` if it is absent."""
    # Probing the batch's small vocabulary is faster than building a hash table of the frequent words per batch.
    dict_indices = (
        pc.index_in(frequent.value["word"], words.dictionary.cast(pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    slots = np.full(len(words.dictionary), _RARE_SLOT, np.int32)
    slots[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)
    return slots[words.indices.to_numpy()]


def _texts_to_slots(frequent: Broadcast, texts: pa.Array) -> Columns:
    words, offsets = pre_tokenize(texts)
    return {"slots": make_list_array(offsets, _lookup_slots(frequent, words))}


def _extract_rare_words(frequent: Broadcast, batch: pa.RecordBatch) -> Columns:
    words, offsets = pre_tokenize(batch["text"])
    rare_indices = np.flatnonzero(_lookup_slots(frequent, words) == _RARE_SLOT)
    row_indices = np.searchsorted(offsets, rare_indices, "right") - 1
    return {
        "row": batch["row"].take(row_indices),
        "position": rare_indices - offsets[row_indices],
        "word": words.take(rare_indices),
    }


def _assemble_token_ids(
    frequent: Broadcast,
    tokens: Broadcast | None,
    slot_lists: pa.Array,
    rare_ids: pa.Array,
) -> Columns:
    frequent_ids = frequent.value["ids"]
    slots = slot_lists.flatten().to_numpy().copy()
    rare_indices = np.flatnonzero(slots == _RARE_SLOT)
    slots[rare_indices] = len(frequent_ids) + np.arange(len(rare_indices))
    ids_by_word = pa.concat_arrays(
        [frequent_ids, rare_ids.flatten().cast(frequent_ids.type)]
    ).take(slots)
    offsets = slot_lists.offsets.to_numpy()
    token_ids = make_list_array(
        ids_by_word.offsets.to_numpy()[offsets - offsets[0]], ids_by_word.values
    )
    return {"token_ids": token_ids} | (
        _decode_token_ids(tokens, token_ids) if tokens else {}
    )


def _broadcast_token_table(spark: SparkSession, ranks: Ranks) -> Broadcast:
    table = pa.record_batch(
        {
            "id": pa.array(ranks.values(), pa.int64()),
            "bytes": pa.array(ranks, pa.large_binary()),
        }
    )
    return spark.sparkContext.broadcast(table)


def _decode_token_ids(table: Broadcast, id_lists: pa.Array) -> Columns:
    table_indices = pc.index_in(id_lists.flatten().cast(pa.int64()), table.value["id"])
    data, token_offsets = flatten_bytes(
        table.value["bytes"].take(table_indices).fill_null("\ufffd".encode())
    )
    offsets = id_lists.offsets.to_numpy()
    return {
        "decoded": from_bytes(
            data, token_offsets[offsets - offsets[0]], pa.large_binary()
        )
    }
