"""Sanitize column names for compatibility with any file format or model library.

Feature names embed category values, so they may contain any character or differ only in case.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import count


def sanitize_name(name: str) -> str:
    """Replace each code point that is not a Unicode letter or number with an underscore."""
    return "".join(
        char if unicodedata.category(char)[0] in "LN" else "_" for char in name
    )


def find_name_collisions(names: Sequence[str]) -> set[str]:
    """Return the names that collide after sanitization, ignoring case."""
    name_counts = Counter(sanitize_name(name).lower() for name in names)
    return {name for name in names if name_counts[sanitize_name(name).lower()] > 1}


def build_safe_name_map(
    names: Sequence[str], assigned: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Map each name to a sanitized name that is unique, ignoring case.

    On a collision, the first name keeps the sanitized form and the others get a numeric
    suffix. Entries in ``assigned`` are preserved, so columns can be added to a stored table
    without renaming existing ones.
    """
    name_map = dict(assigned or {})
    used_names = {safe_name.lower() for safe_name in name_map.values()}
    reserved_names = {sanitize_name(name).lower() for name in names}
    for name in names:
        if name in name_map:
            continue
        safe_name = sanitize_name(name)
        if safe_name.lower() in used_names:
            safe_name = _add_unique_suffix(safe_name, used_names | reserved_names)
        name_map[name] = safe_name
        used_names.add(safe_name.lower())
    return {name: name_map[name] for name in names}


def _add_unique_suffix(name: str, unavailable_names: set[str]) -> str:
    candidates = (f"{name}_{suffix}" for suffix in count(2))
    return next(
        candidate
        for candidate in candidates
        if candidate.lower() not in unavailable_names
    )
