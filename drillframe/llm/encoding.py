"""Encode texts as token ids using a pretrained tokenizer file."""

import hashlib
import json
import os
import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from importlib.metadata import version

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from drillframe.llm.texts import iter_batch_slices

Encoder = Callable[[pa.Array], pa.LargeListArray]

# Bytes of text per encoder batch. Encoding needs roughly 20 times this much memory.
ENCODE_BATCH_BYTES = 6 << 20
# The tokenizer library holds about 100 bytes per token during a call.
_BYTES_PER_CALL = 256 << 10
_WORDS_PER_CALL = 16


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's contents, serialized with each task, and the library that loads it."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def read(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "TokenizerFile":
        """Read a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file.

        ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable. It is treated as a local
        path on the driver unless it has a URI scheme such as ``hdfs://``.
        """
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(
            os.path.splitext(name)[1]
        )
        if library is None:
            raise ValueError(f"{name} is neither a .json nor a .model file")
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        if "://" in path:
            return cls(
                library,
                bytes(spark.read.format("binaryFile").load(path).first().content),
            )
        with open(path, "rb") as file:
            return cls(library, file.read())

    @property
    def version(self) -> str:
        """Return a digest of the file contents and the tokenizer library version."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def encoder(self) -> Encoder:
        """Load the tokenizer and return a function that maps texts to token ids.

        No special tokens (such as BOS or EOS) are added, and truncation and padding are disabled.
        """
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return _make_batched_encoder(
                lambda texts: processor.encode(texts, num_threads=1)
            )
        # Avoid CPU oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = _make_batched_encoder(
            lambda texts: (
                enc.ids
                for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            )
        )
        return (
            _make_word_dedup_encoder(tokenizer, encode)
            if _is_plain_byte_level_bpe(tokenizer)
            else encode
        )


def _make_batched_encoder(
    encode: Callable[[list[str]], Iterable[Sequence[int]]],
) -> Encoder:
    def encode_in_batches(texts: pa.Array) -> pa.LargeListArray:
        batches = (
            encode(texts[span].to_pylist())
            for span in iter_batch_slices(texts, _BYTES_PER_CALL)
        )
        return pa.concat_arrays(
            [pa.array(ids, pa.large_list(pa.uint32())) for ids in batches]
        )

    return encode_in_batches


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether this is plain byte-level BPE, which encodes each word independently."""
    if tokenizer.normalizer or not isinstance(tokenizer.pre_tokenizer, ByteLevel):
        return False
    model = json.loads(tokenizer.model.__getstate__())
    return (
        tokenizer.pre_tokenizer.use_regex
        and not tokenizer.pre_tokenizer.add_prefix_space
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _make_word_dedup_encoder(tokenizer: Tokenizer, encode: Encoder) -> Encoder:
    """Build an encoder that deduplicates the words in each batch before encoding them.

    Deduplication accounts for most of the speedup. Texts are split only where byte-level BPE
    splits them regardless of context, so the ids are identical to those of the full text.
    """
    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_byte_lengths[token_id] = len(token.content.encode())
    boundary_table = _build_word_boundary_table(tokenizer)

    def find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = boundary_table[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def encode_words(words: pa.Array) -> pa.LargeListArray:
        data, offsets = _to_bytes_and_offsets(words)
        inner_offsets = offsets[1:-1]
        would_merge = ~boundary_table[data[inner_offsets - 1], data[inner_offsets]]
        splits = [offsets[::_WORDS_PER_CALL], inner_offsets[would_merge], offsets[-1:]]
        ids = encode(
            _from_bytes_and_offsets(data, np.unique(np.concatenate(splits)))
        ).flatten()
        token_ends = np.cumsum(token_byte_lengths[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right"), ids
        )

    def encode_texts(texts: pa.Array) -> pa.LargeListArray:
        data, text_offsets = _to_bytes_and_offsets(texts)
        word_offsets = find_word_offsets(data, text_offsets)
        words = _from_bytes_and_offsets(data, word_offsets).dictionary_encode()
        # Release the hash table's memory from Arrow's pool so NumPy and the tokenizer can use it.
        pa.default_memory_pool().release_unused()
        ids = encode_words(words.dictionary).take(words.indices)
        text_starts = ids.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.LargeListArray.from_arrays(text_starts, ids.values)

    return encode_texts


def _build_word_boundary_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a byte-pair lookup table of word boundaries before whitespace or punctuation."""
    boundary_table = np.zeros((256, 256), bool)
    boundary_table[:, list(b" \t\r\n")] = True
    boundary_table[
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
    ] = False
    boundary_table[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        content = list(token.content.encode())
        boundary_table[content[:-1], content[1:]] = False
    return boundary_table


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous byte view of the texts, with their start offsets and the end offset."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
