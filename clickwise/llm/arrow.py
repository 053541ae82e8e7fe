"""Running a function over Arrow batches while the other columns pass through."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def append_columns(
    df: DataFrame,
    source: str,
    schema: str,
    compute: Callable[[list], list[list]],
    slice_bytes: int = 4 << 20,
) -> DataFrame:
    """``df`` with new columns computed from the values of column ``source``.

    ``compute`` takes a list of values and returns one list per new column.
    It is called on slices of about ``slice_bytes`` of input, so a task's
    memory does not depend on how long the texts are.  Columns of ``df`` that
    already have one of the new names are replaced.
    """
    new = StructType.fromDDL(schema)
    taken = {f.name.lower() for f in new.fields}
    kept = [f.name for f in df.schema.fields if f.name.lower() not in taken]
    names, plain = new.names, df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [f.type for f in to_arrow_schema(new)]
        for batch in batches:
            values = batch.column(plain.index(source))
            for part, begin, count in slices(values, slice_bytes):
                columns = compute(part.to_pylist())
                rest = batch.slice(begin, count)
                yield pa.RecordBatch.from_arrays(
                    [rest.column(plain.index(c)) for c in kept] + [pa.array(v, t) for v, t in zip(columns, types)],
                    names=kept + names,
                )

    fields = [df.schema[c] for c in kept] + new.fields
    return df.mapInArrow(run, StructType(fields))


def slices(values: pa.Array, slice_bytes: int) -> Iterator[tuple[pa.Array, int, int]]:
    """(slice, begin, count) covering ``values``, each of about
    ``slice_bytes`` bytes, or elements of lists, unless a single value is larger."""
    import pyarrow.compute as pc

    measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = pc.fill_null(measure(values), 0).to_pylist()
    begin = held = 0
    for i, size in enumerate(sizes):
        if i > begin and held + size > slice_bytes:
            yield values.slice(begin, i - begin), begin, i - begin
            begin, held = i, 0
        held += size
    if begin < len(sizes):
        yield values.slice(begin), begin, len(sizes) - begin


def equal_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[list[np.ndarray]]]:
    """The columns of each run of rows that agree in the first ``keys`` columns,
    in lists of the runs that end in one batch.  Rows must come sorted by these."""
    held: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held:
            columns = [np.concatenate(c) for c in zip(held, columns)]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns[:keys]], axis=0)) + 1
        held = [c[cuts[-1] if len(cuts) else 0 :] for c in columns]
        yield [[c[i:j] for c in columns] for i, j in zip([0, *cuts[:-1]], cuts)]
    if held:
        yield [held]
