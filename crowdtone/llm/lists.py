"""Vectorized helpers for Arrow list arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    return np.concatenate([[0], lists.value_lengths().fill_null(0).to_numpy().cumsum()])


def replace_list_values(values: pa.Array, lists: pa.ListArray) -> pa.ListArray:
    """Replace the flattened elements of ``lists`` with ``values`` by position, dropping nulls."""
    if not values.null_count:
        return pa.ListArray.from_arrays(offsets(lists), values)
    null_indices = pc.indices_nonzero(values.is_null()).to_numpy().view(np.int64)
    list_offsets = offsets(lists)
    return pa.ListArray.from_arrays(
        list_offsets - null_indices.searchsorted(list_offsets), values.drop_null()
    )
