"""Working on Arrow batches in blocks of bounded size, inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

BlockFunction = Callable[..., pa.Array]


def block_slices(values: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut texts or lists into runs of about ``limit`` bytes or elements. No value is split."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy() + 1)[:-1]
    cuts = np.flatnonzero(np.diff(starts // limit)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(values)])
    )


def map_blocks(work: BlockFunction, result_type: str, *columns: Column) -> Column:
    """Apply ``work`` to blocks of the columns, which are cut by the sizes in the first one."""
    return map_blocks_with_setup(lambda: work, result_type, *columns)


def map_blocks_with_setup(
    prepare: Callable[[], BlockFunction],
    result_type: str,
    *columns: Column,
    limit: int = BLOCK_BYTES
) -> Column:
    """``per_block`` for work that each task sets up once, and lets go of when it ends."""

    def in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = prepare()
        for batch in batches:
            # Workers are reused, and would otherwise hold on to what earlier jobs needed.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for part in block_slices(arrays[0], limit):
                yield work(*(array[part] for array in arrays))

    # The mark keeps the optimizer from evaluating the function again for a filter on its result.
    return F.arrow_udf(in_blocks, result_type).asNondeterministic()(*columns)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of some consecutive runs, its run and its position in that run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Arrays of one length as the fields of a struct."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the offsets at which they start and end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not bounds[-1]:
        return np.empty(0, np.uint8), bounds
    first = np.frombuffer(offsets, np.int64)[texts.offset]
    return np.frombuffer(data, np.uint8, bounds[-1], first), bounds


class Words(NamedTuple):
    """The words of some texts in order: the text of each, and its index in ``spellings``."""

    text: np.ndarray
    code: np.ndarray
    spellings: pa.Array

    def sizes(self) -> np.ndarray:
        """Each word's bytes."""
        return pc.binary_length(self.spellings).to_numpy()[self.code]


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pieces.flatten(), "")
    coded = pieces.flatten().filter(is_word).dictionary_encode()
    owners = pc.list_parent_indices(pieces).filter(is_word)
    return Words(owners.to_numpy(), coded.indices.to_numpy(), coded.dictionary)
