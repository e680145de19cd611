"""Helpers for processing text with NumPy in size-limited chunks inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.scratch import get_shared_folder

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES, CHUNK_BYTES = 8 << 20, 2 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 1024

_prepared_contexts: WeakSet = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed.

    Also lower the Arrow batch size for Python workers unless the session already sets it. Several
    copies of each batch are held off-heap, so Spark's default causes executor memory pressure.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    staging_dir = get_shared_folder(spark).session_child(package_dir.name)
    (staging_dir / f"{staging_dir.name}.zip").create_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile((staging_dir / f"{staging_dir.name}.zip").path)
    _prepared_contexts.add(spark.sparkContext)


def get_chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of similar byte size, each exceeding the limit by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    total_bytes = max(int(sizes.sum()), 1)
    chunk_ids = (
        (np.cumsum(sizes) - sizes) * -(-total_bytes // chunk_bytes) // total_bytes
    )
    offsets = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in zip(offsets, offsets[1:])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the size of ``text``, which must not be null."""
    for batch in batches:
        yield from (
            batch[span] for span in get_chunk_slices(batch["text"], chunk_bytes)
        )


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs ``func`` per chunk. The first column must be non-null text."""
    prepare_workers(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[span] for column in columns]
            for span in get_chunk_slices(columns[0])
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    return F.arrow_udf(apply_in_chunks, return_type)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_lists(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.ListArray:
    """Build a list array from the rows of a matrix, or from flat values and their offsets."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values.ravel())
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def as_blobs(matrix: np.ndarray) -> pa.Array:
    """Serialize matrix rows to binary values, which Spark transfers much faster than arrays."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def from_blobs(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize the output of ``as_blobs`` into a matrix. Requires at least one row."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype).reshape(len(blobs), -1)
