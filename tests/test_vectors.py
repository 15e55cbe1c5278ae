"""Reading Arrow batches piece by piece."""

import pyarrow as pa

from somnia.functions.vectors import in_pieces


def test_pieces_hold_only_their_own_rows():
    batch = pa.RecordBatch.from_pydict({"n": list(range(10)), "x": [[float(i)] * i for i in range(10)]})
    pieces = list(in_pieces(iter([batch, batch.slice(0, 0), batch.slice(7)]), 4))
    assert [p.num_rows for p in pieces] == [4, 4, 2, 3]
    assert sum((p.to_pylist() for p in pieces), []) == batch.to_pylist() + batch.slice(7).to_pylist()
    for p in pieces:
        x = p.column("x")
        assert len(x.values) == sum(map(len, x.to_pylist())) and x.offsets[0].as_py() == 0
