"""Helpers for running this package's NumPy and Arrow code on executors in size-bounded slices."""

import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from pacemark.sources.files import HadoopFolder, create_scratch_folder

# Intermediate arrays are many times larger than the input text, so limit how much a task processes at once.
SLICE_BYTES = 1 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "pacemark-workers.zip"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(path, path.relative_to(_PACKAGE_DIR.parent))
        folder = HadoopFolder(spark, create_scratch_folder(spark))
        folder.create(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(folder.path(_ARCHIVE_NAME))


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file as text. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def map_texts(
    docs_df: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a column that applies ``func`` as an Arrow UDF to the full, sanitized texts of ``docs_df``."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in text_slices(texts, slice_bytes)
            ]
        )

    ship_package(docs_df.sparkSession)
    return arrow_udf(apply_in_slices, return_type)(sanitized_text())


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), slice_bytes)


def bounded_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield contiguous slices with a total cost of at most ``budget``. An item over budget gets its own slice."""
    cumulative_costs = np.append(0, np.cumsum(costs, dtype=np.int64))
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy binary array, with one value per pair of consecutive element ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
