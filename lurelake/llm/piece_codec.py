"""SentencePiece encoding and decoding with a lookup table of distinct chunks.

A chunk is a word of the normalised text plus its leading whitespace markers. Pieces never cross
chunk boundaries, so a text's token ids are the concatenation of its chunks' ids. Spark finds the
repeated chunks in the corpus and tokenizes each once. The resulting size-limited lookup table is
sent to every task, which joins the ids back by position. A chunk missing from the table is
tokenized once per slice that contains it, which is far cheaper than shuffling the corpus to join
on rare words.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, octet_length
from sentencepiece import SentencePieceProcessor

from lurelake.llm.balance import top_rows_by_weight
from lurelake.llm.batches import (
    Batches,
    map_batches,
    map_slices,
    iter_slices,
    text_bytes,
)
from lurelake.llm.columns import sanitize_text, with_struct_fields
from lurelake.llm.scratch import scratch_tables

MARKER = "▁"
MAX_TABLE_CHUNK_LENGTH = 64

_IDS_TYPE = pa.list_(pa.int32())


def load_piece_model(path: str) -> SentencePieceProcessor:
    """Load a SentencePiece model and validate that it supports chunk-by-chunk encoding.

    The model is serialized with the tasks, so executors do not need access to the file.
    """
    model = SentencePieceProcessor(model_file=str(path))
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
        raise ValueError(f"{path} has pieces that cross whitespace markers.")
    if not model.normalize("a").startswith(MARKER):
        raise ValueError(f"{path} does not mark the first word of a text.")
    return model


def build_chunk_table(
    docs: DataFrame, model: SentencePieceProcessor, size: int = 250_000
) -> pa.Table:
    """Build a ``chunk, ids`` table of up to ``size`` most frequent short chunks in ``docs.text``.

    The table can be reused for any corpus, since it affects only encoding speed, never the ids.
    """

    def count_repeated_chunks(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                chunk, count = (
                    _split_into_chunks(model, batch["text"][row_slice])
                    .values.value_counts()
                    .flatten()
                )
                yield pa.record_batch({"chunk": chunk, "count": count}).filter(
                    pc.greater(count, 1)
                )

    chunk_counts = (
        map_batches(
            count_repeated_chunks,
            docs.select(sanitize_text().alias("text")),
            "chunk string, count bigint",
        )
        .filter(octet_length("chunk") <= MAX_TABLE_CHUNK_LENGTH)
        .groupBy("chunk")
        .agg(F.sum("count").alias("count"))
    )
    ids = map_slices(
        lambda chunks: [_encode_chunks(model, chunks)], col("chunk"), "ids array<int>"
    )
    with scratch_tables(docs.sparkSession) as save:
        return with_struct_fields(
            top_rows_by_weight(save(chunk_counts), "count", size).select("chunk"), ids
        ).toArrow()


def encode(
    docs: DataFrame, model: SentencePieceProcessor, table: pa.Table
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, without BOS or EOS tokens.

    Null or empty text produces an empty array. Rows are encoded independently, including
    duplicates, and empty input returns an empty result.
    """
    ids = map_slices(
        lambda texts: [_encode_slice(model, table, texts)],
        sanitize_text(),
        "ids array<int>",
    )
    return with_struct_fields(docs, ids)


def decode(rows: DataFrame, model: SentencePieceProcessor) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    valid_ids = F.filter(
        "ids", lambda piece_id: piece_id.between(0, model.get_piece_size() - 1)
    )
    ids = coalesce(valid_ids, array()).cast("array<int>")
    decoded = map_slices(
        lambda id_lists: [_decode_slice(model, id_lists)], ids, "decoded string"
    )
    return with_struct_fields(rows, decoded)


def round_trip(
    docs: DataFrame, model: SentencePieceProcessor, table: pa.Table
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass through Python."""
    encode_and_decode = partial(_round_trip_slice, model, table)
    return with_struct_fields(
        docs,
        map_slices(
            encode_and_decode, sanitize_text(), "ids array<int>, decoded string"
        ),
    )


def _split_into_chunks(model: SentencePieceProcessor, texts: pa.Array) -> pa.ListArray:
    """Normalise each text and split it before every run of whitespace markers."""
    data, offsets = text_bytes(
        pa.array(map(model.normalize, texts.to_pylist()), pa.string())
    )
    lead_byte, *continuation_bytes = MARKER.encode()
    marker_offsets = np.flatnonzero(data == lead_byte)
    for byte_index, byte in enumerate(continuation_bytes, 1):
        marker_offsets = marker_offsets[data[marker_offsets + byte_index] == byte]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets] = True
    is_boundary[marker_offsets + len(MARKER.encode())] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), chunks)


def _encode_chunks(model: SentencePieceProcessor, chunks: pa.Array) -> pa.ListArray:
    # The model prepends a whitespace marker to any non-empty input.
    words = [chunk.removeprefix(MARKER) for chunk in chunks.to_pylist()]
    marker_only_ids = [model.piece_to_id(MARKER)]
    return pa.array(
        [ids or marker_only_ids for ids in model.encode(words, num_threads=1)],
        _IDS_TYPE,
    )


def _encode_slice(
    model: SentencePieceProcessor, table: pa.Table, texts: pa.Array
) -> pa.ListArray:
    chunks = _split_into_chunks(model, texts)
    dict_encoded = chunks.values.dictionary_encode()
    table_indices = pc.index_in(dict_encoded.dictionary, table["chunk"])
    is_missing = table_indices.is_null().to_numpy(zero_copy_only=False)
    cached_ids = (
        table["ids"].take(table_indices.drop_null()).combine_chunks().cast(_IDS_TYPE)
    )
    encodings = pa.concat_arrays(
        [cached_ids, _encode_chunks(model, dict_encoded.dictionary.filter(is_missing))]
    )
    encoding_indices = (
        np.where(
            is_missing, len(cached_ids) + np.cumsum(is_missing), np.cumsum(~is_missing)
        )
        - 1
    )
    ordered_ids = encodings.take(encoding_indices[dict_encoded.indices.to_numpy()])
    return pa.ListArray.from_arrays(
        ordered_ids.offsets.take(chunks.offsets), ordered_ids.values
    )


def _decode_slice(model: SentencePieceProcessor, ids: pa.ListArray) -> list[str]:
    flat_ids = ids.values.to_numpy()
    spans = pairwise(ids.offsets.to_pylist())
    return [
        model.decode(flat_ids[start:end].tolist()) if end > start else ""
        for start, end in spans
    ]


def _round_trip_slice(
    model: SentencePieceProcessor, table: pa.Table, texts: pa.Array
) -> tuple:
    ids = _encode_slice(model, table, texts)
    return ids, _decode_slice(model, ids)
