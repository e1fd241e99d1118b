"""Named feature sets of the tabular model comparison.

Four groups of rolling-path features are used alone (``Indiv: <group>``) and
cumulatively in group order (``Seq: <g1> + <g2> ...``).  ENMO is in none.
"""

from __future__ import annotations

from collections.abc import Sequence

#: Feature groups, in the order the cumulative sets add them.
FEATURE_GROUPS: dict[str, list[str]] = {
    "Raw Accel": ["x_g", "y_g", "z_g"],
    "ODBA": ["odba"],
    "VeDBA": ["vedba"],
    "Magnitude": ["mag"],
}


def feature_sets() -> list[tuple[str, list[str]]]:
    """The eight ``(name, columns)`` feature sets, individual ones first."""
    names = list(FEATURE_GROUPS)
    sets = [(f"Indiv: {g}", list(FEATURE_GROUPS[g])) for g in names]
    for k in range(1, len(names) + 1):
        cols = [c for g in names[:k] for c in FEATURE_GROUPS[g]]
        sets.append(("Seq: " + " + ".join(names[:k]), cols))
    return sets


def resolve_feature_sets(columns: Sequence[str]) -> list[tuple[str, list[str], bool]]:
    """Each set with whether all its columns exist in ``columns``."""
    have = set(columns)
    return [(name, cols, all(c in have for c in cols)) for name, cols in feature_sets()]
