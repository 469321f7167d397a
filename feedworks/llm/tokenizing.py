"""Tokenize documents using a vocabulary file from the ``tokenizers`` library."""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from feedworks.llm.batches import decode_texts, slice_batches
from feedworks.llm.corpus import select_id_and_text

TOKEN_TYPE = np.dtype("<u4")
MAX_VOCABULARY_BYTES = 40 << 20
_MAX_CACHED_BYTES = 40 << 20
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 200


def tokenize(
    docs: DataFrame, vocabulary_file: str, end_id: int, by_word: bool
) -> DataFrame:
    """Return ``doc_id`` and ``ids``, the token ids followed by ``end_id`` as ``TOKEN_TYPE`` bytes.

    Set ``by_word`` only if the tokenizer discards whitespace and never merges across it. Each
    distinct word is then encoded only once, which produces the same ids several times faster.
    """
    vocabulary = Path(vocabulary_file)
    if vocabulary.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{vocabulary_file} is too large for a vocabulary.")
    # Python workers reuse broadcast values across tasks, so the encoder's word cache persists too.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": vocabulary.read_text("utf-8")}
    )
    end_token = np.array([end_id], TOKEN_TYPE).tobytes()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state.value.setdefault(
            "encoder", _CachingEncoder(worker_state.value["vocabulary"])
        )
        encode_texts = encoder.word_by_word if by_word else encoder.text_by_text
        for batch in slice_batches(batches, budget=_SLICE_BYTES):
            ids = pc.binary_join_element_wise(
                encode_texts(batch["text"]), end_token, b""
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return select_id_and_text(docs).mapInArrow(
        encode_partition, "doc_id long, ids binary"
    )


class _CachingEncoder:
    """A tokenizer with a bounded cache of encoded words.

    The cache is an Arrow table because Python objects would use five times as much memory.
    """

    def __init__(self, vocabulary: str) -> None:
        self._vocabulary = vocabulary
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def text_by_text(self, texts: pa.Array) -> pa.Array:
        return pa.array(list(map(self._encode, decode_texts(texts))), pa.binary())

    def word_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        flat_words = words.values.cast(pa.binary())
        distinct_words = flat_words.unique()
        cached = self._known.filter(pc.is_in(self._known["word"], distinct_words))
        new_entries = self._learn(
            distinct_words.filter(pc.invert(pc.is_in(distinct_words, cached["word"])))
        )
        lookup = pa.concat_tables([cached, new_entries]).combine_chunks()
        ids = (
            lookup["ids"].take(pc.index_in(flat_words, lookup["word"])).combine_chunks()
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _learn(self, words: pa.Array) -> pa.Table:
        chunks = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = pa.chunked_array(list(map(self._encode_words, chunks)), pa.binary())
        new_entries = pa.table({"word": words, "ids": ids.combine_chunks()})
        if self._known.nbytes < _MAX_CACHED_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        return new_entries

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode the words as a single text and assign each token to the word it starts in."""
        decoded_words = decode_texts(words)
        encoding = self._tokenizer.encode(
            " ".join(decoded_words), add_special_tokens=False
        )
        word_starts = np.cumsum([0, *map(len, decoded_words)]) + np.arange(
            len(words) + 1
        )
        token_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        buffers = (token_offsets * TOKEN_TYPE.itemsize).astype(np.int32), np.array(
            encoding.ids, TOKEN_TYPE
        )
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )

    def _encode(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_TYPE).tobytes()
