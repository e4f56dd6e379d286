"""Byte-level BPE tokenization of whole texts that encodes each distinct word only once."""

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from stationflow.llm.checksums import crc32

END_OF_DOCUMENT = 1
CACHED_CHUNKS = 1_000_000

# A plain chunk (an optional space or newline, then one Latin word) and its byte-level BPE pre-tokenization pattern.
_PLAIN_CHUNK = r"\A[ \n]?[!-~\x{A1}-\x{24F}]{1,60}\z"
_PLAIN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
# Tab is a safe separator: plain chunks never contain one, and the pattern above makes each tab its own token.
_SEPARATOR = "\t"
# UTF-8 encodings of all non-ASCII whitespace, as integers. Older Unicode versions also treat U+180E as whitespace.
_WIDE_SPACES = [
    int.from_bytes(c.encode())
    for c in map(chr, range(128, 0x3001))
    if c.isspace() or c == "\u180e"
]
_PLACE_MASK = 0xFFFFFFFF


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Chunks:
    """Texts split before each run of whitespace, where byte-level BPE always starts a new token.

    ``values`` holds all chunks. Those of text ``n`` are ``values[bounds[n] : bounds[n + 1]]``.
    """

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.binary()).to_numpy(False).tolist()
        data = b"".join(encoded)
        text_starts = np.cumsum([0, *map(len, encoded)])
        is_chunk_start = _whitespace_starts(data)
        is_chunk_start[text_starts] = True
        offsets = np.flatnonzero(is_chunk_start)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        self.values = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        self.bounds = np.searchsorted(offsets, text_starts)

    @cached_property
    def coded(self) -> pa.DictionaryArray:
        """The dictionary-encoded chunks: ``dictionary`` holds the distinct values and ``indices`` points into it."""
        return self.values.cast(pa.binary()).dictionary_encode()


class ByteLevelEncoder:
    """Encoder that produces exactly the token ids of a ``tokenizers`` definition, several times faster.

    Uncached plain chunks are encoded in a single ``tiktoken`` call with the same vocabulary. Input on which the
    two libraries could differ, such as newer Unicode and special tokens, falls back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        splitter = tokenizer.pre_tokenizer
        valid = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        if (
            not valid
            or tokenizer.normalizer
            or not isinstance(tokenizer.model, models.BPE)
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE that leaves its input as it is"
            )
        self.id_type = np.min_scalar_type(tokenizer.get_vocab_size() - 1)
        byte_map = _alphabet_to_bytes()
        ranks = {
            token.translate(byte_map).encode("latin-1"): id_
            for token, id_ in tokenizer.get_vocab(False).items()
        }
        self._quick = tiktoken.Encoding(
            "bytes", pat_str=_PLAIN_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._cache = _ChunkCache()

    def encode(self, chunks: Chunks) -> pa.Array:
        """Return each text's token ids followed by `END_OF_DOCUMENT`, packed as the bytes of an ``id_type`` array."""
        encoded = chunks.coded
        by_text = pa.ListArray.from_arrays(
            chunks.bounds, self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        terminator = np.array(END_OF_DOCUMENT, self.id_type).tobytes()
        return pc.binary_join_element_wise(
            pc.binary_join(by_text, pa.scalar(b"")), terminator, b""
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct chunks, tokenizing only the cache misses."""
        checksums = crc32(chunks)
        hit_indices, cached_ids = self._cache.look_up(chunks, checksums)
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        uncached = chunks.take(miss_indices)
        is_plain = pc.match_substring_regex(
            uncached.view(pa.string()), _PLAIN_CHUNK
        ).to_numpy(False)
        for token in self._special:
            is_plain &= ~pc.match_substring(uncached, token).to_numpy(False)

        plain_chunks = uncached.filter(is_plain)
        fallback_chunks = uncached.filter(~is_plain)
        miss_indices = np.append(miss_indices[is_plain], miss_indices[~is_plain])
        new_ids = pa.concat_arrays(
            [self._encode_plain(plain_chunks), self._encode_any(fallback_chunks)]
        )
        self._cache.add(
            pa.concat_arrays([plain_chunks, fallback_chunks]),
            checksums[miss_indices],
            new_ids,
        )
        order = np.empty(len(chunks), np.int64)
        order[np.append(hit_indices, miss_indices)] = np.arange(len(chunks))
        return pa.concat_arrays([cached_ids, new_ids]).take(order)

    def _encode_plain(self, chunks: pa.Array) -> pa.Array:
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(chunks)], chunks.view(pa.string())),
            _SEPARATOR,
        )
        ids = self._quick.encode_to_numpy(joined[0].as_py() + _SEPARATOR)
        is_separator = ids == self._quick.encode_single_token(_SEPARATOR)
        offsets = np.append(
            0, (~is_separator).cumsum()[is_separator] * self.id_type.itemsize
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(ids[~is_separator].astype(self.id_type)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(chunks), buffers)

    def _encode_any(self, chunks: pa.Array) -> pa.Array:
        texts = (chunk.decode(errors="replace") for chunk in chunks.to_pylist())
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        return pa.array(
            [np.array(ids, self.id_type).tobytes() for ids in encoded], pa.binary()
        )


class _ChunkCache:
    """Cache of packed token ids for up to `CACHED_CHUNKS` chunks, with a `_directory` index reused across batches.

    When full, it evicts chunks with no hits since the previous eviction, so it adapts when the language changes.
    """

    def __init__(self):
        self._restart(pa.array([], pa.binary()), pa.array([], pa.binary()))

    def look_up(
        self, chunks: pa.Array, checksums: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the input indices and token ids of cache hits. Checksum matches are verified byte for byte."""
        queries = _directory(checksums, 0)
        positions = np.searchsorted(self._directory, queries & ~_PLACE_MASK)
        in_bounds = positions < len(self._directory)
        queries = queries[in_bounds]
        entries = self._directory[positions[in_bounds]]
        candidates = np.flatnonzero(queries >> 32 == entries >> 32)
        index_pairs = np.sort(
            entries[candidates] << 32 | (queries[candidates] & _PLACE_MASK)
        )
        input_indices = index_pairs & _PLACE_MASK
        cache_indices = index_pairs >> 32
        is_hit = pc.equal(
            chunks.take(input_indices), self._chunks.take(cache_indices)
        ).to_numpy(False)
        self._asked_for[cache_indices[is_hit]] = True
        return input_indices[is_hit], self._ids.take(cache_indices[is_hit])

    def add(self, chunks: pa.Array, checksums: np.ndarray, ids: pa.Array) -> None:
        if len(self._chunks) + len(chunks) > CACHED_CHUNKS:
            retained = np.flatnonzero(self._asked_for)[: CACHED_CHUNKS // 2]
            self._restart(self._chunks.take(retained), self._ids.take(retained))
        free_slots = CACHED_CHUNKS - len(self._chunks)
        entries = _directory(checksums[:free_slots], len(self._chunks))
        self._directory = np.append(self._directory, entries)
        # A stable sort only has to merge the two sorted runs.
        self._directory.sort(kind="stable")
        self._chunks = pa.concat_arrays([self._chunks, chunks[:free_slots]])
        self._ids = pa.concat_arrays([self._ids, ids[:free_slots]])
        self._asked_for = np.append(self._asked_for, np.zeros(len(entries), bool))

    def _restart(self, chunks: pa.Array, ids: pa.Array) -> None:
        self._chunks, self._ids = chunks, ids
        self._directory = _directory(crc32(chunks), 0)
        self._asked_for = np.zeros(len(chunks), bool)


def _directory(checksums: np.ndarray, start_index: int) -> np.ndarray:
    """Build a sorted index with each chunk's checksum in the high 32 bits and its position in the low 32 bits."""
    return np.sort(
        checksums.astype(np.int64) << 32
        | np.arange(start_index, start_index + len(checksums))
    )


def _whitespace_starts(data: bytes) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking ASCII whitespace not preceded by any Unicode whitespace."""
    codes = np.frombuffer(b"".join([bytes(3), data, bytes(1)]), np.uint8)
    is_space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    is_run_start = is_space[3:] & ~is_space[2:-1]
    after_non_ascii = np.flatnonzero(is_run_start & (codes[2:-1] >= 128))
    preceding_bytes = sum(
        codes[after_non_ascii + i].astype(np.int32) << (16 - 8 * i) for i in range(3)
    )
    inside_run = np.isin(preceding_bytes, _WIDE_SPACES) | np.isin(
        preceding_bytes & 0xFFFF, _WIDE_SPACES
    )
    is_run_start[after_non_ascii[inside_run]] = False
    return is_run_start


def _alphabet_to_bytes() -> dict[int, int]:
    """Map the byte-level alphabet from U+0100 onward back to non-printable bytes. Printable bytes need no mapping."""
    alphabet = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    return dict(enumerate((byte for byte in range(256) if byte not in alphabet), 256))
