import pyarrow as pa

from domainsift.functions.slices import SLICE_ROWS, map_slices


def test_only_one_slice_is_held_as_python_objects():
    alive = [0, 0]

    class Row(dict):
        def __init__(self, n):
            super().__init__(n=n)
            alive[0] += 1
            alive[1] = max(alive)

        def __del__(self):
            alive[0] -= 1

    n = 20 * SLICE_ROWS + 3
    out = map_slices(Row, pa.array(range(n)), pa.struct([("n", pa.int64())]))
    assert out.to_pylist() == [{"n": i} for i in range(n)]
    assert alive[1] <= 2 * SLICE_ROWS
    assert len(map_slices(Row, pa.array([], pa.int64()), out.type)) == 0
