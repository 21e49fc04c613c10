import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.batches import iter_chunks


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 3000), max_size=12), max_size=8))
def test_iter_chunks_preserves_rows_and_exceeds_size_limit_by_at_most_one_row(lengths):
    batches = [
        pa.record_batch({"text": pa.array(["x" * n for n in batch], pa.string())})
        for batch in lengths
    ]
    actual = [
        [len(text) for text in chunk["text"].to_pylist()]
        for chunk in iter_chunks(batches, 1000)
    ]
    assert sum(actual, []) == sum(lengths, [])
    assert all(chunk and sum(chunk[:-1]) < 1000 for chunk in actual)
