"""The mapping that tells a build which entities and relationships a set of tables holds.

A mapping is small (it grows with the number of columns, never with rows), so it
is held on the driver as frozen dataclasses once read from its tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field


class MappingError(ValueError):
    """The mapping cannot drive a build (bad key declarations, conflicting bindings ...)."""


@dataclass(frozen=True)
class TableBinding:
    """How one table feeds an entity: the key column and the other mapped columns."""

    table: str
    key_column: str
    properties: tuple[tuple[str, str], ...] = ()  # (property, column), key excluded


@dataclass(frozen=True)
class Entity:
    name: str
    key_property: str
    bindings: tuple[TableBinding, ...]  # in table order: a later table wins a shared property

    @property
    def properties(self) -> tuple[str, ...]:
        seen: list[str] = []
        for b in self.bindings:
            for p, _ in b.properties:
                if p not in seen:
                    seen.append(p)
        return tuple(seen)

    @property
    def tables(self) -> tuple[str, ...]:
        return tuple(b.table for b in self.bindings)

    def defined_by(self, table: str, column: str) -> bool:
        """True if every non-null value of the column makes a node of this entity."""
        return any((b.table, b.key_column) == (table, column) for b in self.bindings)


@dataclass(frozen=True)
class Relationship:
    name: str
    source_entity: str
    source_property: str
    source_table: str
    source_column: str
    target_entity: str
    target_property: str
    target_table: str
    target_column: str
    join_keys: tuple[tuple[str, str], ...] = ()  # (source-table column, target-table column)

    @property
    def is_join(self) -> bool:
        return bool(self.join_keys)


@dataclass(frozen=True)
class Mapping:
    entities: tuple[Entity, ...]
    relationships: tuple[Relationship, ...] = field(default_factory=tuple)

    def entity(self, name: str) -> Entity:
        for e in self.entities:
            if e.name == name:
                return e
        raise MappingError(f"unknown entity {name!r}")

    @property
    def tables(self) -> tuple[str, ...]:
        out: list[str] = []
        for e in self.entities:
            for t in e.tables:
                if t not in out:
                    out.append(t)
        for r in self.relationships:
            for t in (r.source_table, r.target_table):
                if t not in out:
                    out.append(t)
        return tuple(out)


def entities_from_bindings(rows, table_order: tuple[str, ...] | None = None) -> tuple[Entity, ...]:
    """Assemble entities from flat binding rows.

    ``rows`` are (entity, property, is_key, source_table, source_column) tuples in
    any order.  Fails, naming the entity, when a table binds no key, two key
    properties, or one property to two columns; every table of an entity must bind
    the same key property.
    """
    by_entity: dict[str, dict[str, list[tuple[str, bool, str]]]] = {}
    order: list[str] = []
    for ent, prop, is_key, table, column in rows:
        if ent not in by_entity:
            by_entity[ent] = {}
            order.append(ent)
        by_entity[ent].setdefault(table, [])
        if (prop, bool(is_key), column) not in by_entity[ent][table]:
            by_entity[ent][table].append((prop, bool(is_key), column))
    entities = []
    for ent in order:
        tables = by_entity[ent]
        names = list(tables)
        if table_order:
            names.sort(key=lambda t: table_order.index(t) if t in table_order else len(table_order))
        key_prop = None
        bindings = []
        for t in names:
            props = tables[t]
            keys = sorted({p for p, k, _ in props if k})
            if len(keys) != 1:
                raise MappingError(f"entity {ent!r} binds {len(keys)} key properties in table {t!r}")
            cols_per_prop: dict[str, set[str]] = {}
            for p, _, c in props:
                cols_per_prop.setdefault(p, set()).add(c)
            dup = sorted(p for p, cs in cols_per_prop.items() if len(cs) > 1)
            if dup:
                raise MappingError(f"entity {ent!r} binds property {dup[0]!r} to several columns of {t!r}")
            if key_prop is None:
                key_prop = keys[0]
            elif key_prop != keys[0]:
                raise MappingError(f"entity {ent!r} has key {key_prop!r} and {keys[0]!r} in different tables")
            key_col = next(c for p, k, c in props if k)
            others = tuple((p, c) for p, k, c in props if not k)
            bindings.append(TableBinding(t, key_col, others))
        entities.append(Entity(ent, key_prop, tuple(bindings)))
    return tuple(entities)
