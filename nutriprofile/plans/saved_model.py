"""The five-profile model that scoring reports apply when given no other.

Deviations (per 100 g: energy in kcal, fat, proteins, carbohydrates in
grams) and centroids in the scaled space, slots in feature order.
"""

from __future__ import annotations

from nutriprofile.operators.kmeans import ProfileModel
from nutriprofile.schema import FEATURES

# Sample deviations the saved scaler divides by, in slot order.
SAVED_DEVIATIONS = [230.0, 18.0, 8.0, 25.0]

# Saved centroids C0 to C4 in the scaled space, in slot order.
SAVED_CENTROIDS = [
    [0.15, 0.02, 0.05, 0.3],
    [1.5, 0.2, 1.4, 2.4],
    [1.1, 0.8, 2.4, 0.05],
    [2.3, 1.5, 0.75, 2.0],
    [3.8, 5.4, 0.0, 0.0],
]


def saved_model() -> ProfileModel:
    return ProfileModel(list(FEATURES), list(SAVED_DEVIATIONS), [list(c) for c in SAVED_CENTROIDS])
