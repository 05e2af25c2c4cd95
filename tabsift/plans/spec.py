"""Column roles of a table: identifier, label, measures, categories, fills and bounds.

The roles live in a small table (``column_name, position, role,
fill_strategy, upper_bound``) so the recipe names no column in code. It has
one row per column of the data table and never grows with the data, so it is
read to the driver once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ColumnRoles:
    columns: tuple[str, ...]
    identifier: str | None
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    fill: dict[str, str] = field(default_factory=dict)
    upper_bounds: dict[str, float] = field(default_factory=dict)

    @property
    def text(self) -> tuple[str, ...]:
        """Columns that stay text after cleaning (categories and label), in table order."""
        return tuple(c for c in self.columns if c in self.categorical or c == self.label)

    @property
    def features_text(self) -> tuple[str, ...]:
        """Category columns that become features (label excluded), in table order."""
        return tuple(c for c in self.columns if c in self.categorical)

    def fill_strategies(self, columns: tuple[str, ...] | list[str]) -> dict[str, str]:
        """Strategy per column: the declared one, else ``mean`` for measures and ``max`` for text."""
        out = {}
        for c in columns:
            if c == self.identifier:
                continue
            out[c] = self.fill.get(c) or ("mean" if c in self.numeric else "max")
        return out


def roles_from_table(roles: DataFrame) -> ColumnRoles:
    """Build :class:`ColumnRoles` from the roles table (one row per column)."""
    rows = sorted(roles.collect(), key=lambda r: r["position"])
    by_role: dict[str, list[str]] = {}
    for r in rows:
        by_role.setdefault(r["role"], []).append(r["column_name"])
    identifiers = by_role.get("identifier", [])
    labels = by_role.get("label", [])
    if len(labels) != 1:
        raise ValueError(f"exactly one label column expected, got {labels}")
    return ColumnRoles(
        columns=tuple(r["column_name"] for r in rows),
        identifier=identifiers[0] if identifiers else None,
        label=labels[0],
        numeric=tuple(by_role.get("numeric", [])),
        categorical=tuple(by_role.get("categorical", [])),
        fill={r["column_name"]: r["fill_strategy"] for r in rows if r["fill_strategy"]},
        upper_bounds={r["column_name"]: float(r["upper_bound"]) for r in rows if r["upper_bound"] is not None},
    )
