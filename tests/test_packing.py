"""Vector packing is lossless and buffers only a few batches at a time."""

import pyarrow as pa

from plotseek.operators.packing import deserialize_vectors, serialize_vectors, regrouped


def make_features_table(lengths: list[int], start_id: int = 0) -> pa.Table:
    features = pa.array([range(length) for length in lengths], pa.list_(pa.int32()))
    return pa.table(
        {"doc_id": range(start_id, start_id + len(lengths)), "features": features}
    )


def test_vector_serialization_is_lossless():
    vectors = make_features_table([2, 0]).append_column(
        "weights", pa.array([[0.1 + 0.2, -5e-324], []])
    )
    assert (
        deserialize_vectors(pa.scalar(serialize_vectors(vectors))).to_pylist()
        == vectors.to_pylist()
    )


def test_regrouping_merges_small_batches_and_splits_large_ones():
    batches = [
        ("a", make_features_table([0, 1])),
        ("b", make_features_table([500, 1], 2)),
        ("a", make_features_table([1] * 7, 4)),
    ]
    actual = [
        (key, batch["doc_id"].to_pylist()) for key, batch in regrouped(batches, 4, 100)
    ]
    assert actual == [
        ("b", [2]),
        ("a", [0, 1, 4, 5]),
        ("a", [6, 7, 8, 9]),
        ("b", [3]),
        ("a", [10]),
    ]


def test_buffering_is_bounded_with_many_keys():
    batches = iter([(key, make_features_table([50], key)) for key in range(100)])
    next(regrouped(batches, 4, 100))
    assert len(list(batches)) > 90
