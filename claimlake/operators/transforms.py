"""Row-level DataFrame -> DataFrame operators.

None of these shuffles except ``dedupe_rows``.  Each fits
``DataFrame.transform`` so layers read as a chain of named steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.functions.hashing import sha256_hex


def flatten_structs(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Promotes the leaves of struct columns to top-level columns under their bare names.

    Each struct is replaced in place by its leaves, so the column order
    follows the input.  A NULL struct gives NULL leaves.  A leaf whose name
    clashes with an existing column is rejected rather than silently shadowed.
    """
    structs = {
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StructType) and (columns is None or f.name in set(columns))
    }
    out: list[Column] = []
    names: list[str] = []
    for f in df.schema.fields:
        if f.name in structs:
            for leaf in f.dataType.fields:
                out.append(F.col(f.name).getField(leaf.name).alias(leaf.name))
                names.append(leaf.name)
        else:
            out.append(F.col(f.name))
            names.append(f.name)
    clashes = {n for n in names if names.count(n) > 1}
    if clashes:
        raise ValueError(f"flattening would duplicate columns: {sorted(clashes)}")
    return df.select(*out)


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType]) -> DataFrame:
    """Casts the named columns; casts to the current type are removed by the optimizer."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Projects and reorders by a list of names."""
    return df.select(*columns)


def reshape_columns(
    df: DataFrame, drop: Iterable[str] = (), rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Drops columns, then renames others."""
    out = df.drop(*drop)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def explode_array(df: DataFrame, column: str, alias: str, keep_empty: bool = False) -> DataFrame:
    """One row per array element under ``alias``, in place of the array column.

    NULL and repeated elements are kept.  Rows whose array is NULL or empty
    give no row, or one row with a NULL element when ``keep_empty`` is set.
    """
    gen = F.explode_outer(column) if keep_empty else F.explode(column)
    cols = [gen.alias(alias) if c == column else F.col(c) for c in df.columns]
    return df.select(*cols)


def hash_columns(df: DataFrame, columns: Iterable[str], suffix: str = "_encrypted") -> DataFrame:
    """Appends the SHA-256 hex digest of each column as ``<name><suffix>`` and drops the originals.

    The digest is of the text exactly as stored; NULL stays NULL.
    """
    columns = list(columns)
    keep = [F.col(c) for c in df.columns if c not in columns]
    return df.select(*keep, *[sha256_hex(c).alias(f"{c}{suffix}") for c in columns])


def add_load_date(df: DataFrame, as_of: str | None = None, name: str = "etl_date") -> DataFrame:
    """Appends the run date as ``dd-MM-yyyy`` text.

    ``as_of`` (``yyyy-MM-dd``) fixes the date for repeatable runs; otherwise
    the query's current date is used.
    """
    day = F.lit(as_of).cast("date") if as_of else F.current_date()
    return df.withColumn(name, F.date_format(day, "dd-MM-yyyy"))


def fill_nulls(df: DataFrame, numeric: int = 0, text: str = "") -> DataFrame:
    """Replaces NULL numbers by ``numeric`` and NULL strings by ``text``.

    Other types (arrays, structs, dates) are left as they are.
    """
    return df.na.fill(numeric).na.fill(text)


def scrub_text(df: DataFrame, columns: Iterable[str], pattern: str = "[^a-zA-Z0-9 ]") -> DataFrame:
    """Turns each column into text and replaces every character matching ``pattern`` by a space."""
    return df.withColumns(
        {c: F.regexp_replace(F.col(c).cast("string"), pattern, " ") for c in columns}
    )


def dedupe_rows(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Keeps one row of each group of rows equal in all (or the given) columns.

    Runs as a hash aggregation with a map-side partial step, so repeated
    rows collapse before the shuffle.
    """
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def filter_period(df: DataFrame, year: int, month: int, year_col: str = "year", month_col: str = "month") -> DataFrame:
    """Keeps the rows of one calendar month."""
    return df.where((F.col(year_col) == year) & (F.col(month_col) == month))
