"""Deterministic random splits based on a hash of the row key and a seed.

``rand`` and ``randomSplit`` can change with partitioning and task retries. A hash of the key
is stable, and any other SQL engine can reproduce it.
"""

from __future__ import annotations


def hash_uniform(key: str, seed: int) -> str:
    """Hash the key to a uniform value in [0, 1), independent across keys and seeds."""
    digest = f"md5(concat('{seed}:', string({key})))"
    return f"(bigint(conv(substr({digest}, 1, 8), 16, 10)) / {2**32}D)"


def in_holdout(key: str, seed: int, fraction: float = 0.25) -> str:
    """Return true for rows in the validation set of an unstratified split."""
    return f"({hash_uniform(key, seed)} < double({fraction}))"


def assign_fold(key: str, n_folds: int, seed: int) -> str:
    """Assign each row to a random, unstratified fold from 1 to ``n_folds``."""
    return f"(int({hash_uniform(key, seed)} * {n_folds}) + 1)"
