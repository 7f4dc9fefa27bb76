"""Records packed into blocks, so that a number of rows bounds the bytes of a written file."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Records are written in blocks of about so many bytes, and files in so many blocks.
BLOCK_BYTES, FILE_BLOCKS = 4 << 20, 16


def in_blocks(records: Iterable[bytes], separator: bytes) -> Iterator[pd.DataFrame]:
    """The records in their order, joined by ``separator`` to blocks; a larger record is a block of its own."""
    held, size = [], 0
    for record in records:
        if held and size + len(record) > BLOCK_BYTES:
            yield pd.DataFrame({"value": [separator.join(held)]})
            held, size = [], 0
        held.append(record)
        size += len(record)
    if held:
        yield pd.DataFrame({"value": [separator.join(held)]})


def write_blocks(blocks: DataFrame, separator: str, folder: str) -> None:
    """Write the binary column ``value``; every record ends with ``separator``, also the last one of a block."""
    blocks.select(F.col("value").cast("string")).write.option("lineSep", separator).option("maxRecordsPerFile", FILE_BLOCKS).text(folder)
