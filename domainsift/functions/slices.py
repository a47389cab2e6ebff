"""Arrow data computed by plain Python, a few hundred values at a time."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

# Values that are Python objects at the same time. As such, records and their cells take many times the memory of Arrow data.
SLICE_ROWS = 256


def map_slices(function: Callable, values: pa.Array, kind: pa.DataType) -> pa.Array:
    """``function`` of each value. However long a batch is, only one slice of it is held as Python objects."""
    slices = (values.slice(at, SLICE_ROWS).to_pylist() for at in range(0, len(values), SLICE_ROWS))
    return pa.concat_arrays([pa.array([], kind), *(pa.array([function(v) for v in held], kind) for held in slices)])
