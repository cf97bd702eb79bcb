"""Declarative description of a table load.

A :class:`LoadSpec` lists the mapped columns of a task in declared order, with
each column's source name, lake type and three independent flags: key, type-1
(overwrite in place) and type-2 (keep history).  One type-2 flag makes the
whole table historical.  A column with no flag is written on insert and never
updated.  Specs are built from the load-definition tables, which are small
control tables of fixed size, so reading them on the driver is cheap.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from .functions.types import lake_type_name

# Technical columns every curated table carries after the mapped ones.
CHECKSUM_SCD1 = "scd1checksum"
CHECKSUM_SCD2 = "scd2checksum"
SURROGATE = "dwh_id"
AUDIT = "etllastmodifiedtimestamp"
VALID_FROM = "validfromdate"
VALID_TO = "validtodate"
VALID_FLAG = "validflag"

TECHNICAL = (CHECKSUM_SCD1, CHECKSUM_SCD2, SURROGATE, AUDIT)
VALIDITY = (VALID_FROM, VALID_TO, VALID_FLAG)

# Comparison operators a stored watermark may use.
OPERATORS = ("=", "<>", "<", "<=", ">", ">=")


@dataclass(frozen=True)
class ColumnSpec:
    target: str
    source: str | None = None
    dtype: str | None = None
    key: bool = False
    scd1: bool = False
    scd2: bool = False
    nullable: bool = True

    @property
    def source_name(self) -> str:
        return self.source or self.target


@dataclass(frozen=True)
class LoadSpec:
    """What one load task writes and how rows are compared."""

    columns: tuple[ColumnSpec, ...]
    order_by: tuple[str, ...] = ()
    incremental_column: str | None = None
    incremental_operator: str = ">"
    is_incremental: bool = True
    is_merge: bool = True
    task_id: int | None = None
    extra: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        names = [c.target.lower() for c in self.columns]
        if len(set(names)) != len(names):
            raise ValueError("two mapped columns share a target name")
        if self.incremental_operator not in OPERATORS:
            raise ValueError(f"unsupported operator {self.incremental_operator!r}")

    @property
    def names(self) -> list[str]:
        return [c.target for c in self.columns]

    @property
    def keys(self) -> list[str]:
        return [c.target for c in self.columns if c.key]

    @property
    def scd1(self) -> list[str]:
        return [c.target for c in self.columns if c.scd1 and not c.key]

    @property
    def scd2(self) -> list[str]:
        return [c.target for c in self.columns if c.scd2 and not c.key]

    @property
    def historical(self) -> bool:
        return bool(self.scd2)

    @property
    def output_columns(self) -> list[str]:
        cols = self.names + list(TECHNICAL)
        if self.historical:
            cols += list(VALIDITY)
        return cols

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.target == name:
                return c
        raise KeyError(name)

    @staticmethod
    def build(names: Sequence[str], keys: Iterable[str] = (), scd1: Iterable[str] = (),
              scd2: Iterable[str] = (), types: Mapping[str, str] | None = None,
              **kwargs) -> "LoadSpec":
        """Spec from plain lists of target names, for jobs defined in code."""
        keys, scd1, scd2 = set(keys), set(scd1), set(scd2)
        types = types or {}
        cols = tuple(ColumnSpec(target=n, dtype=types.get(n), key=n in keys, scd1=n in scd1,
                                scd2=n in scd2) for n in names)
        return LoadSpec(columns=cols, **kwargs)

    @staticmethod
    def from_rows(task: Mapping, mappings: Iterable[Mapping]) -> "LoadSpec":
        """Spec of one task from its ``load_tasks`` row and ``column_mappings`` rows.

        Only active mappings count, in mapping id order.  Without an order column, the
        incremental column orders a batch.  Key columns are kept
        in name order so the surrogate key does not depend on row order.
        """
        active = sorted((m for m in mappings if m["isactive"] == 1), key=lambda m: m["mapping_id"])
        if not active:
            raise ValueError(f"task {task['task_id']} has no active mapping")
        cols = []
        for m in active:
            cols.append(ColumnSpec(
                target=m["target_column_name"].strip().lower(),
                source=m["source_column_name"].strip(),
                dtype=lake_type_name(m["target_column_dtype"]),
                key=m["is_primary"] == 1, scd1=m["is_scd1"] == 1, scd2=m["is_scd2"] == 1,
                nullable=m["is_nullable"] != 0,
            ))

        def renamed(source: str | None) -> str | None:
            """A definition names source columns; a spec names their targets where mapped."""
            source = (source or "").strip().lower()
            return next((c.target for c in cols if c.source_name.lower() == source), source) or None

        incremental = renamed(task.get("incremental_column"))
        order = renamed(task.get("partition_orderby_column")) or incremental
        return LoadSpec(
            columns=tuple(cols), order_by=(order,) if order else (),
            incremental_column=incremental,
            incremental_operator=(task.get("incremental_operator") or ">").strip(),
            is_incremental=task.get("is_incremental", 1) == 1,
            is_merge=task.get("is_merge", 1) == 1,
            task_id=task.get("task_id"),
            extra={"incremental_dtype": lake_type_name(task.get("incremental_column_dtype"))
                   or "timestamp_ntz"},
        )
