"""Fill-in-the-middle examples: a text's middle part moves behind its end, and can be put back.

A text is cut at two of its word ends, and each part gets a sentinel before it. Both orders a model is
trained on are one exchange of neighbouring blocks away from the text's own order, so the parts move
within one buffer: reversing each block and then both together exchanges them. The same exchange with
the blocks' new lengths undoes it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True

RESULT = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def unit_ends(data: bytes | bytearray) -> np.ndarray:
    """Where the units of a UTF-8 text end: a word with the blanks before it, or blanks at the text's end."""
    blank = _BLANK[np.frombuffer(data, dtype=np.uint8)]
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.append(ends, len(blank)) if len(blank) else ends


def exchange(buffer: bytearray, start: int, middle: int, stop: int) -> None:
    """Swaps the blocks from ``start`` to ``middle`` and from there to ``stop``, in place."""
    for a, b in ((start, middle), (middle, stop), (start, stop)):
        buffer[a:b] = buffer[a:b][::-1]


def rearrange(text: str, draws: tuple[int, int, int, int], rate: int, spm_rate: int) -> tuple:
    """Number of units, form, code points of prefix and middle, and the output; see ``fill_in_middle``."""
    buffer = bytearray(text, "utf-8", "surrogatepass")
    ends = unit_ends(buffer)
    first, second = sorted(d % (len(ends) + 1) for d in draws[:2])
    if not text or draws[2] % 100 >= rate or any(s in buffer for s in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), "plain", None, None, text
    a, b = (int(ends[k - 1]) if k else 0 for k in (first, second))
    chars = [len(buffer[i:j].decode("utf-8", "surrogatepass")) for i, j in ((0, a), (a, b))]
    buffer[b:b] = SUFFIX
    buffer[a:a] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = a + len(PREFIX), b + len(PREFIX) + len(MIDDLE)
    spm = draws[3] % 100 < spm_rate
    exchange(buffer, 0 if spm else middle, suffix, len(buffer))
    return len(ends), "spm" if spm else "psm", *chars, buffer.decode("utf-8", "surrogatepass")


def put_back(output: str, form: str) -> str:
    """The text that ``rearrange`` made ``output`` of."""
    if form == "plain":
        return output
    buffer = bytearray(output, "utf-8", "surrogatepass")
    start = buffer.index(SUFFIX)
    exchange(buffer, start, buffer.index(PREFIX if form == "spm" else MIDDLE), len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):  # from the end, so that little has to move up
        at = buffer.index(sentinel)
        del buffer[at:at + len(sentinel)]
    return buffer.decode("utf-8", "surrogatepass")


def fill_in_middle(doc_id: Column, text: Column, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> Column:
    """Each text rearranged for infilling, as a struct of ``RESULT``.

    Of all texts, ``rate`` in 100 are cut into prefix, middle and suffix; ``spm_rate`` in 100 of these come
    as suffix, prefix, middle ("spm"), the others as prefix, suffix, middle ("psm"), each part behind its
    sentinel. The rest stay as they are ("plain", without lengths), as do empty texts and texts that hold a
    sentinel themselves. ``n`` is the number of units a text may be cut between. All choices follow from
    the seed and the document's id, so rows of equal id and text come out alike; a null text is an empty
    one, and a null id counts as an id without digits.
    """
    @F.arrow_udf(RESULT)
    def fill(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for key, value in zip(ids, texts):
            known = key.as_py()
            digest = hashlib.sha256(f"{seed}:{'' if known is None else known}".encode()).hexdigest()
            draws = tuple(int(digest[k:k + 8], 16) for k in range(0, 32, 8))
            rows.append(rearrange(value.as_py() or "", draws, rate, spm_rate))
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["n", "form", "prefix_chars", "middle_chars", "output"])

    return fill.asNondeterministic()(doc_id, text)  # so that Spark computes it once, however many fields are read


def restore(output: Column, form: Column) -> Column:
    """The text from before ``fill_in_middle``, from its fields output and form."""
    @F.arrow_udf("string")
    def back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([put_back(o.as_py(), f.as_py()) for o, f in zip(outputs, forms)], pa.string())

    return back(output, form)
