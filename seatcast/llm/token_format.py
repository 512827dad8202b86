"""Token file format: the concatenated token ids of all documents, encoded with Simple-8b.

A file consists of little-endian 64-bit words in the following sections:

=========  ===================================================================================
ids        Blocks of ``simple8b.BLOCK_VALUES`` token ids; only the last block may be partial.
blocks     One word per block: its CRC-32 in the high 32 bits, its offset in the low 32 bits.
documents  Simple-8b encoded: per-document token counts, then document id validity flags,
           then the delta-encoded document ids, modulo ``2**64``.
trailer    Counts of id words, tokens and documents, the CRC-32 of both tables, and ``MAGIC``.
=========  ===================================================================================
"""

import zlib

import numpy as np
import pyarrow as pa

from seatcast.llm import simple8b
from seatcast.llm.arrays import counts_to_offsets
from seatcast.llm.simple8b import BLOCK_VALUES

MAGIC = int.from_bytes(b"S8BTOK01", "little")
_WORD_DTYPE = np.dtype("<u8")
_TRAILER_WORDS = 5
_LOW_32_BITS_MASK = 0xFFFFFFFF


def _checksums(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
    return np.array([zlib.crc32(words[start:end]) for start, end in spans], np.uint64)


class TokenWriter:
    """Appends documents to a stream, buffering less than one block of token ids."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        self.n_tokens = 0
        self.n_documents = 0
        self._words = 0
        self._held = np.empty(0, np.uint32)
        self._blocks = []
        self._documents = [np.empty((3, 0), np.int64)]

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        is_valid = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self._documents.append(
            np.stack([lengths, is_valid, doc_ids.fill_null(0).to_numpy()])
        )
        self.n_tokens += len(ids)
        self.n_documents += len(lengths)
        ids = np.concatenate([self._held, ids])
        aligned_length = len(ids) - len(ids) % BLOCK_VALUES
        self._write_blocks(ids[:aligned_length])
        self._held = ids[aligned_length:]

    def _write_blocks(self, ids: np.ndarray) -> None:
        words, offsets = simple8b.encode(ids)
        words = words.astype(_WORD_DTYPE)
        block_starts = (self._words + offsets[:-1]).astype(np.uint64)
        self._blocks.append(_checksums(words, offsets) << 32 | block_starts)
        self._words += len(words)
        if self._words > _LOW_32_BITS_MASK:
            raise OverflowError("A token file cannot hold more than 32 GiB")
        self.stream.write(words)

    def finish(self) -> None:
        """Flush the last block, then write the tables and the trailer."""
        self._write_blocks(self._held)
        documents = np.concatenate(self._documents, axis=1)
        documents[2] = np.diff(documents[2], prepend=0)
        tables = np.concatenate(
            [*self._blocks, simple8b.encode(documents.ravel())[0]], dtype=_WORD_DTYPE
        )
        counts = self._words, self.n_tokens, self.n_documents
        self.stream.write(tables)
        self.stream.write(np.array([*counts, zlib.crc32(tables), MAGIC], _WORD_DTYPE))


class TokenReader:
    """Random-access reader for a token file. Reading corrupt data raises ``ValueError``.

    Document ``i`` has id ``doc_ids[i]`` and spans tokens ``starts[i]`` up to ``starts[i + 1]``.
    """

    def __init__(self, file: pa.NativeFile):
        self.file = file
        trailer_start = file.size() // _WORD_DTYPE.itemsize - _TRAILER_WORDS
        n_words, n_tokens, _, checksum, magic = self._read(
            trailer_start, trailer_start + _TRAILER_WORDS
        ).tolist()
        if magic != MAGIC:
            raise ValueError(
                "This is not a token file, or it was not written to its end"
            )
        tables = self._read(n_words, trailer_start)
        n_blocks = -(-n_tokens // BLOCK_VALUES)
        if zlib.crc32(tables) != checksum:
            raise ValueError("The tables of a token file are damaged")
        self._checksums = tables[:n_blocks] >> 32
        self._offsets = np.append(
            (tables[:n_blocks] & _LOW_32_BITS_MASK).astype(np.int64), n_words
        )
        lengths, is_valid, deltas = (
            simple8b.decode(tables[n_blocks:]).astype(np.int64).reshape(3, -1)
        )
        self.doc_ids = pa.array(deltas.cumsum(), mask=is_valid == 0)
        self.starts = counts_to_offsets(lengths)

    def _read(self, start: int, end: int) -> np.ndarray:
        if not 0 <= start <= end:
            raise ValueError("A token file is shorter than it says")
        word_size = _WORD_DTYPE.itemsize
        return np.frombuffer(
            self.file.read_at((end - start) * word_size, start * word_size), _WORD_DTYPE
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        start_block = start // BLOCK_VALUES
        end_block = -(-end // BLOCK_VALUES)
        offsets = self._offsets[start_block : end_block + 1]
        words = self._read(offsets[0], offsets[-1])
        if (
            _checksums(words, offsets - offsets[0])
            != self._checksums[start_block:end_block]
        ).any():
            raise ValueError(
                f"A token file is damaged between its ids {start} and {end}"
            )
        return simple8b.decode(words)[start % BLOCK_VALUES :][: end - start].astype(
            np.uint32
        )
