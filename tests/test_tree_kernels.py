"""Tests for the inner loops of tree explanation and training."""

import pickle
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from seatcast.features.matrix import Matrix
from seatcast.models import explanations
from seatcast.models.trees import BoostedModel


def test_contributions_accumulate_without_cast_after_pickle_round_trip(monkeypatch):
    splits = {
        "slot": [0, None, None],
        "threshold": [0.5, None, None],
        "missing_left": [False] * 3,
    }
    nodes = pa.table(
        {"tree": [1] * 3, "node": [1, 2, 3], "value": [1.0, -1.0, 4.0], **splits}
    )
    explainer = explanations._Explainer(
        "stump", BoostedModel(["x"], 0.0, nodes), Matrix(None, ["x"])
    )
    unpickled = pickle.loads(pickle.dumps(explainer, 5))
    original_add = np.add
    dtype_matches = []

    def spy_add_at(totals, indices, contributions):
        dtype_matches.append(contributions.dtype is totals.dtype)
        original_add.at(totals, indices, contributions)

    monkeypatch.setattr(np, "add", SimpleNamespace(at=spy_add_at))
    assert unpickled.contributions(np.array([[0.0], [1.0]])).tolist() == [[-2.0], [3.0]]
    assert dtype_matches == [True]
