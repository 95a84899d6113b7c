"""Count tokens per document in flat token files that have no index.

Each file contains only fixed-width token ids, with an end-of-document id after each document.
Tasks scan blocks of a file independently, so even a single large file is processed in parallel. A
prefix scan over one summary row per block then determines where each block's first document starts.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.scans import get_shuffle_partitions
from reelmart.sources.scratch import stage

BLOCK_TOKENS = 1 << 22
# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_token_files(
    spark: SparkSession, location: str, pattern: str = "*"
) -> DataFrame:
    """Recursively list (path, length) for files whose names match the glob pattern, without opening them."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(location).select("path", "length")


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and path for use in a task."""
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return (path, document_no, first_token, n_tokens, terminated) for each document in ``files`` (path, length).

    ``dtype`` is the NumPy type of a token id. Document and token indices are zero-based within each file, and
    ``n_tokens`` excludes the separator. Consecutive separators delimit an empty document. Tokens after the
    last separator form a document with ``terminated`` set to false. A document may span any number of blocks.

    A file listed twice is read once. Empty files and rows with a null path or length produce no documents,
    and other columns are ignored. A file whose size is not a multiple of the id width fails the job, since
    its ``dtype`` must be wrong. Empty input produces empty output.
    """
    token_size = np.dtype(dtype).itemsize

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path, length, block_start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            if length % token_size:
                raise ValueError(
                    f"{path} has {length} bytes, which are not whole ids of {token_size} bytes"
                )
            fs, fs_path = resolve_file_system(path)
            with fs.open_input_file(fs_path) as file:
                data = file.read_at(
                    min(block_tokens * token_size, length - block_start * token_size),
                    block_start * token_size,
                )
            tokens = np.frombuffer(data, dtype)
            ends = block_start + np.flatnonzero(tokens == separator)
            if (
                block_start + len(tokens) == length // token_size
                and tokens[-1] != separator
            ):
                ends = np.append(ends, length // token_size)
            yield pa.record_batch(
                {
                    "path": [path],
                    "tokens": [length // token_size],
                    "block": [block_start],
                    "ends": [ends],
                }
            )

    valid_files = (
        files.select("path", "length")
        .filter("path IS NOT NULL AND length > 0")
        .distinct()
    )
    blocks = valid_files.withColumn(
        "block",
        F.expr(
            f"explode(sequence(0L, (length - 1) div {token_size}, {block_tokens}L))"
        ),
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(files.sparkSession), "path", "block"
    )
    scanned_blocks, _ = stage(
        repartitioned.mapInArrow(
            find_document_ends,
            "path string, tokens bigint, block bigint, ends array<bigint>",
        )
    )
    return _stitch_blocks(scanned_blocks.filter("size(ends) > 0"))


def _stitch_blocks(blocks: DataFrame) -> DataFrame:
    """Convert per-block end offsets to document rows, using the document count and last end of preceding blocks."""
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.selectExpr(
        "path", "block", "size(ends) AS documents", "array_max(ends) AS last_end"
    ).select(
        "path",
        "block",
        F.coalesce(F.sum("documents").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    spans_expr = "transform(ends, (end, n) -> struct(coalesce(get(ends, n - 1), end_before) + 1 AS start, end AS end))"
    documents = blocks.join(block_offsets, ["path", "block"]).selectExpr(
        "*", f"posexplode({spans_expr}) AS (n, span)"
    )
    return documents.selectExpr(
        "path",
        "documents_before + n AS document_no",
        "span.start AS first_token",
        "span.end - span.start AS n_tokens",
        "span.end < tokens AS terminated",
    )
