"""Struct, array and JSON helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _without(names: Sequence[str]) -> Callable[[Column], Column]:
    """A one-argument function that drops ``names`` from a struct, for ``transform``."""
    fields = tuple(names)
    return lambda item: item.dropFields(*fields)


def drop_nested_fields(df: DataFrame, spec: Mapping[str, Sequence[str]]) -> DataFrame:
    """Remove fields from struct columns, or from the structs of array columns, by a ``{column: [field, ...]}`` map.

    Names the struct lacks are ignored, a NULL struct or array stays NULL, and
    removing every field of a struct is refused. Arrays are rewritten element
    by element inside the row, with no explode and regroup.
    """
    replacements = {}
    for col_name, names in spec.items():
        dtype = df.schema[col_name].dataType
        in_array = isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType)
        struct_type = dtype.elementType if in_array else dtype
        if not isinstance(struct_type, T.StructType):
            raise ValueError(f"column {col_name!r} is neither a struct nor an array of structs")
        present = [f.name for f in struct_type.fields]
        drop = [n for n in names if n in present]
        if len(drop) == len(present):
            raise ValueError(f"removing {drop} would leave struct {col_name!r} without fields")
        if drop and in_array:
            replacements[col_name] = F.transform(F.col(col_name), _without(drop))
        elif drop:
            replacements[col_name] = F.col(col_name).dropFields(*drop)
    return df.withColumns(replacements) if replacements else df


def flatten_struct(df: DataFrame, col_name: str, prefix: str) -> DataFrame:
    """Replace a struct column with one top-level column per field, named ``prefix + field``."""
    dtype = df.schema[col_name].dataType
    fields = [F.col(col_name)[f.name].alias(prefix + f.name) for f in dtype.fields]
    others = [F.col(f"`{c}`") for c in df.columns if c != col_name]
    return df.select(*others, *fields)


def expand_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace every struct column, however deep, with one column per leaf field.

    A leaf is named by its path joined with ``sep`` (``geo`` -> ``geo_city``);
    a NULL struct gives NULL in each of its columns. Arrays stay as they are.
    Two paths that would get the same name are refused.
    """
    while any(isinstance(f.dataType, T.StructType) for f in df.schema.fields):
        cols = []
        for f in df.schema.fields:
            if isinstance(f.dataType, T.StructType):
                cols += [F.col(f"`{f.name}`")[sub.name].alias(f"{f.name}{sep}{sub.name}") for sub in f.dataType.fields]
            else:
                cols.append(F.col(f"`{f.name}`"))
        df = df.select(*cols)
        if len(set(df.columns)) != len(df.columns):
            raise ValueError(f"flattened column names collide: {df.columns}")
    return df


def flatten_nested(df: DataFrame, explode: str | None = None, position: str | None = None, sep: str = "_") -> DataFrame:
    """Deep rows to flat ones: structs become path-named columns and one named array becomes rows.

    ``explode`` names an array by its dotted path (``edits`` or ``doc.edits``);
    each element becomes a row, its position (from 0) goes to ``position`` if
    given, and a struct element is expanded in turn. A row whose array is empty
    or NULL is kept once, with NULLs. Other arrays stay arrays: exploding two
    sibling arrays together would pair every element of one with every
    element of the other, so flatten each into its own table instead.
    """
    flat = expand_structs(df, sep)
    if explode is None:
        return flat
    name = explode.replace(".", sep)
    if name not in flat.columns or not isinstance(flat.schema[name].dataType, T.ArrayType):
        raise ValueError(f"{explode!r} is not an array column of the table")
    others = [F.col(f"`{c}`") for c in flat.columns if c != name]
    pos_name = position or "__flat_pos"
    exploded = flat.select(*others, F.posexplode_outer(F.col(f"`{name}`")).alias(pos_name, name))
    if position is None:
        exploded = exploded.drop(pos_name)
    return expand_structs(exploded, sep)


def rows_to_json(df: DataFrame, name: str = "body", keep: Sequence[str] = ()) -> DataFrame:
    """Each row as one JSON object text; NULL fields are left out."""
    return df.select(*keep, F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias(name))


def array_fold(arr: Column, zero: Column, fn: Callable[[Column, Column], Column]) -> Column:
    """Left fold of an array from ``zero``."""
    return F.aggregate(arr, zero, fn)
