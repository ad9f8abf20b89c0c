"""Frozen specs that describe a star schema as data.

A :class:`Dimension` names its table, surrogate key, attributes, the recodes applied
to its members, the fact columns it is looked up on, and a size class that picks the
numbering strategy. :class:`FactOptions` holds the opt-in corrections to the lookup
rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Recode:
    """Replace a whole value equal to ``source`` with ``target`` in ``column``."""

    column: str
    source: str
    target: str


@dataclass(frozen=True)
class Dimension:
    """One dimension of the star.

    ``attributes`` are the member columns in output and key order. ``lookup_on`` are
    the fact columns compared with the members when a fact row looks up its key; by
    default all attributes. ``large`` dimensions grow with the data and are numbered
    with range partitioning instead of one global window.
    """

    table: str
    key: str
    attributes: tuple[str, ...]
    recodes: tuple[Recode, ...] = ()
    lookup_on: tuple[str, ...] | None = None
    large: bool = False

    @property
    def lookup_columns(self) -> tuple[str, ...]:
        return self.lookup_on if self.lookup_on is not None else self.attributes


@dataclass(frozen=True)
class FactOptions:
    """Opt-in corrections of the lookup rules; all off reproduces the original mart.

    * ``recode_lookups`` applies the dimension recodes to the fact side too, so
      recoded members are found.
    * ``match_all_attributes`` matches the student on every attribute (id and sex)
      null-safely, so each RAW row yields exactly one fact row.
    * ``null_safe`` compares NULL equal to NULL in every lookup.
    """

    recode_lookups: bool = False
    match_all_attributes: bool = False
    null_safe: bool = False


ALL_CORRECTIONS = FactOptions(recode_lookups=True, match_all_attributes=True, null_safe=True)


@dataclass(frozen=True)
class Star:
    """A fact table with its dimensions and measures."""

    fact_table: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[str, ...]
    dimension_order: tuple[str, ...] = field(default=())

    def dimension(self, table: str) -> Dimension:
        for dim in self.dimensions:
            if dim.table == table:
                return dim
        raise KeyError(table)

    def owner_of(self, attribute: str) -> Dimension:
        """The dimension holding ``attribute``."""
        for dim in self.dimensions:
            if attribute in dim.attributes:
                return dim
        raise KeyError(attribute)

    @property
    def fact_columns(self) -> tuple[str, ...]:
        keys = tuple(self.dimension(t).key for t in self.dimension_order)
        return keys + self.measures
