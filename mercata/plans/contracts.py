"""Declarative table contracts.

A contract lists an entity's columns in order. Each field says how landed text
becomes a typed value (its normaliser), which row test the typed value must
pass, and whether the column is declared nullable. One generic ``conform``
pipeline (``mercata.operators.conform``) applies any contract, so adding an
entity means writing data, not code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column

Normaliser = Callable[[Column], Column]
RowTest = Callable[[], Column]

LINEAGE_COLUMNS = ("_ingestion_timestamp", "_source_file")


@dataclass(frozen=True)
class Field:
    """One contract column.

    ``test`` is a predicate over the standardised row (columns referenced by
    name); a row passes only when it is TRUE, so NULL fails. Tests that relate
    several columns (arithmetic identities, cost bands) belong to the column
    they check, which is how rejections name the failing column.
    """

    name: str
    dtype: str
    normalise: Normaliser
    test: RowTest | None = None
    nullable: bool = False


@dataclass(frozen=True)
class EntityContract:
    entity: str
    key: str
    fields: tuple[Field, ...]
    parents: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def output_columns(self) -> list[str]:
        return self.columns + list(LINEAGE_COLUMNS)

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def with_field(self, name: str, **changes) -> EntityContract:
        """A copy with one field changed, for contract variants."""
        return replace(
            self,
            fields=tuple(replace(f, **changes) if f.name == name else f for f in self.fields),
        )

    def ddl(self) -> str:
        """The silver schema in DDL form, lineage included."""
        cols = [f"{f.name} {f.dtype}" for f in self.fields]
        cols += ["_ingestion_timestamp timestamp", "_source_file string"]
        return ", ".join(cols)
