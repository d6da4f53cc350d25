"""Column names that cannot clash."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T


def distinct_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """The names, in order, each with a number added if another one or a ``taken`` one is the same but for case.

    Names that stand alone never change, whatever the others are renamed to.
    """
    names = list(names)
    used = {n.lower() for n in taken}
    reserved = used | {n.lower() for n in names}
    found = []
    for name in names:
        new, number = name, 2
        if name.lower() in used:
            while (new := f"{name}_{number}").lower() in reserved:
                number += 1
        used.add(new.lower())
        reserved.add(new.lower())
        found.append(new)
    return found


def with_distinct_fields(kind: T.DataType) -> T.DataType:
    """A type whose structs, however deep, have distinct field names; casting to it renames by position."""
    if isinstance(kind, T.StructType):
        names = distinct_names(f.name for f in kind.fields)
        return T.StructType([T.StructField(n, with_distinct_fields(f.dataType), f.nullable) for n, f in zip(names, kind.fields, strict=True)])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(with_distinct_fields(kind.elementType), kind.containsNull)
    return kind
