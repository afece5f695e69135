"""Byte-level file features.

Counting the 256 byte values of a file has no built-in Spark expression, so
the histogram is an Arrow UDF using ``numpy.bincount``; it
runs inside the scan's tasks with no shuffle.  Everything derived from the
histogram (entropy, the feature vector) is a native expression again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Byte values counted by the histogram.
BYTE_VALUES = 256


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def byte_histogram(content: pa.Array) -> pa.Array:
    """Share of each byte value 0..255 in the content; all zeros when empty.

    Contents are read in place and all shares of a batch share one block of memory.
    """
    shares = np.zeros((len(content), BYTE_VALUES))
    for row, data in zip(shares, content, strict=True):
        if data.is_valid and len(data.as_buffer()):
            found = np.frombuffer(data.as_buffer(), dtype=np.uint8)
            np.divide(np.bincount(found, minlength=BYTE_VALUES), found.size, out=row)
    starts = pa.array(np.arange(len(content) + 1, dtype=np.int32) * BYTE_VALUES)
    return pa.ListArray.from_arrays(starts, pa.array(shares.ravel()), mask=content.is_null())


def histogram_entropy(hist: Column) -> Column:
    """-sum p*log2(p) over the non-zero shares, in [0, 8]."""
    return F.aggregate(F.filter(hist, lambda p: p > 0), F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


#: Printable strings: maximal runs of at least five bytes in 0x20..0x7E.
PRINTABLE_RUN = "[ -~]{5,}"


def printable_runs(content: Column) -> Column:
    """Array of printable runs; each byte maps to one character first."""
    return F.regexp_extract_all(F.decode(content, "ISO-8859-1"), F.lit(PRINTABLE_RUN), 0)
