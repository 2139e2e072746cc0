"""Distributed gradient-boosted trees with early stopping on the exact validation AUC.

MLlib's ``GBTClassifier`` has no AUC- or patience-based early stopping, cannot resume training,
rejects missing and infinite values, and scans the data once per level of every tree of every
model. Here, all models in a cross-validation or search share one Spark pass per level.
"""

from creditloom.boosting.growing import Settings
from creditloom.boosting.model import Model, with_scores
from creditloom.boosting.training import Fit, Fitted, train

__all__ = ["Fit", "Fitted", "Model", "Settings", "train", "with_scores"]
