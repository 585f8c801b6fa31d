"""Cache tokenisation results so that each distinct text fragment is tokenised once per Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.text import decode_strings

CHUNK_BYTES = 1 << 22
MEMORY_BYTES = 48 << 20


class FragmentCache:
    """Caches the results of ``compute`` for text fragments, up to ``MEMORY_BYTES``.

    ``split_table[x, y]`` indicates whether to split a text between the bytes ``x`` and ``y``. Nothing is evicted when
    the cache is full, because the fragments seen first tend to be the most frequent.
    """

    def __init__(
        self,
        split_table: np.ndarray,
        compute: Callable[[list[str]], Iterable],
        result_type: pa.DataType,
    ):
        self._may_cut = split_table.ravel()
        self._solve = compute
        self._known = pa.array([], pa.binary())
        self._results = pa.array([], result_type)

    def results(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the result for every fragment, in order, and the offsets of each text's fragments."""
        fragments, offsets = self._cut([text.encode() for text in texts])
        encoded = fragments.dictionary_encode()
        dict_indices = (
            pc.index_in(self._known, encoded.dictionary).fill_null(-1).to_numpy()
        )
        result_indices = np.full(len(encoded.dictionary), -1)
        result_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = encoded.dictionary.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(self._known) + np.arange(len(misses))
        results = pa.concat_arrays(
            [
                self._results,
                pa.array(self._solve(decode_strings(misses)), self._results.type),
            ]
        )
        if self._known.nbytes + misses.nbytes + results.nbytes <= MEMORY_BYTES:
            self._known, self._results = (
                pa.concat_arrays([self._known, misses]),
                results,
            )
        return results.take(result_indices).take(encoded.indices), offsets

    def _cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        ), np.searchsorted(offsets, text_offsets)
