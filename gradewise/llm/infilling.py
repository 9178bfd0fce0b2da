"""Fill-in-the-middle documents: texts cut in three, with the middle moved to the end.

A model that reads ``prefix, suffix, middle`` learns to write what fits between two given
parts. All texts of a batch are rearranged at once: where a part begins, the displacement of
its bytes changes, so running sums over the few parts of each text give every part its place in
the output, and each part's bytes move there as one block. Restoring finds the three marks,
which part the output again, and moves the blocks back.

Texts that hold a mark already, and empty ones, stay as they are ("plain"), as their output
could not be told apart. Null texts count as empty. Cuts depend on a row's key and the seed
alone; rows with a null key or equal keys are cut at equal shares. Work takes about five bytes
of memory for each byte of a text, however long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.llm.common import portions, text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The mark before each part, in reading order, and what stands there in plain texts.
PART_MARKS = pa.array([PREFIX, MIDDLE, SUFFIX, ""], pa.large_string())
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
FORMS = np.array([PLAIN, PREFIX_FIRST, SUFFIX_FIRST])
#: Which part comes where in the output, by form; parts are counted in reading order.
ORDERS = np.array([[0, 1, 2], [0, 2, 1], [2, 0, 1]])
NEWLINE = 10


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes one after another, and where each begins (and the last ends)."""
    data = texts.cast(pa.large_binary())
    _, places, values = data.buffers()
    begins = np.frombuffer(places, np.int64)[data.offset:data.offset + len(data) + 1]
    whole = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    return whole[begins[0]:begins[-1]], begins - begins[0]


def texts_of(values: np.ndarray | pa.Buffer, begins: np.ndarray) -> pa.Array:
    """The reverse of ``text_bytes``."""
    return pa.Array.from_buffers(pa.large_string(), len(begins) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(begins, np.int64)), pa.py_buffer(values)])


def moved(blocks: pa.Array, order: np.ndarray) -> pa.Array:
    """One text for each row of ``order``: the blocks that it numbers, one after another."""
    taken = blocks.take(pa.array(order.ravel()))
    _, places, values = taken.buffers()
    begins = np.frombuffer(places, np.int64)[taken.offset:taken.offset + len(taken) + 1]
    return texts_of(values if values is not None else b"", begins[::order.shape[1]]).cast(pa.string())


def find_marks(values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks begin, and the number of the text that holds each."""
    at = np.flatnonzero(values[:-2] == ord("<"))
    at = at[(values[at + 2] == ord(">")) & np.isin(values[at + 1], list(b"PSM"))]
    text = np.searchsorted(begins, at, side="right") - 1
    whole = at + 3 <= begins[text + 1]
    return at[whole], text[whole]


def cut_lines(values: np.ndarray, begins: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of lines, and where its prefix, middle and suffix begin."""
    ends = np.append(0, np.flatnonzero(values == NEWLINE) + 1)
    first, last = (np.searchsorted(ends, at, side="right") for at in (begins[:-1], begins[1:]))
    lines = last - first + ((begins[1:] > begins[:-1]) & (ends[last - 1] != begins[1:]))
    cuts = np.sort(hashes[:, :2] % (lines + 1)[:, None], axis=1)
    at = np.where(cuts == 0, begins[:-1, None], np.where(
        cuts == lines[:, None], begins[1:, None], ends[np.minimum(first[:, None] + cuts - 1, len(ends) - 1)]))
    return lines, np.concatenate([begins[:-1, None], at], 1)


def rearrange(texts: pa.Array, hashes: np.ndarray, rate: int, suffix_first: int) -> dict[str, pa.Array]:
    """The outputs of a batch with each text's ``n``, ``form`` and the sizes of its parts."""
    values, begins = text_bytes(texts)
    lines, starts = cut_lines(values, begins, hashes)
    plain = (begins[1:] == begins[:-1]) | (hashes[:, 2] % 100 >= rate)
    plain[find_marks(values, begins)[1]] = True
    form = np.where(plain, 0, np.where(hashes[:, 3] % 100 < suffix_first, 2, 1))
    parts = texts_of(values, np.append(starts.ravel(), begins[-1]))
    order = np.empty((len(form), 6), np.int64)
    order[:, 1::2] = ORDERS[form] + 3 * np.arange(len(form))[:, None]
    order[:, ::2] = np.where(plain[:, None], 3, ORDERS[form]) + len(parts)
    letters = pc.utf8_length(parts).to_numpy().reshape(-1, 3)
    chars = [pa.array(letters[:, p], pa.int64(), mask=plain) for p in (0, 1)]
    return {"n": pa.array(lines, pa.int64()), "form": pa.array(FORMS[form].tolist(), pa.string()), "prefix_chars": chars[0],
            "middle_chars": chars[1], "output": moved(pa.concat_arrays([parts, PART_MARKS]), order)}


def put_back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that a batch of outputs was made from."""
    values, begins = text_bytes(outputs)
    form = np.select([pc.equal(forms, f).to_numpy(zero_copy_only=False) for f in FORMS[1:]], [1, 2], 0)
    marks, text = find_marks(values, begins)
    # Each output is a mark, a part, a mark and so on; a plain one is its first part, and the rest is empty.
    starts = np.repeat(begins[1:, None], 6, 1)
    starts[:, :2] = begins[:-1, None]
    starts[form > 0] = (marks[form[text] > 0].reshape(-1, 3, 1) + [0, 3]).reshape(-1, 6)
    order = 2 * np.argsort(ORDERS, axis=1)[form] + 1 + 6 * np.arange(len(form))[:, None]
    return moved(texts_of(values, np.append(starts.ravel(), begins[-1])), order)


def cut_hashes(key: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 from the digest of ``<seed>:<key>``."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 0, rate: int = 50, suffix_first: int = 50, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per document: its key, ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``rate`` percent of the texts are cut at two random line borders; of these ``suffix_first``
    percent become ``<S>suffix<P>prefix<M>middle`` (form spm), the others
    ``<P>prefix<S>suffix<M>middle`` (psm). The rest stays plain.
    """
    kept = docs.schema[key]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in portions(batch["text"]):
                rows = batch.slice(done, len(texts))
                hashes = np.stack([rows[f"h{i}"].to_numpy() for i in range(4)], 1)
                yield pa.RecordBatch.from_pydict({"key": rows["key"], **rearrange(texts, hashes, rate, suffix_first)})
                done += len(texts)

    rows = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"),
                       *[h.alias(f"h{i}") for i, h in enumerate(cut_hashes(key, seed))])
    return rows.mapInArrow(transform, f"key {kept.dataType.simpleString()}, n long, form string, prefix_chars long, "
                                      "middle_chars long, output string").withColumnRenamed("key", key)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    @F.arrow_udf("string")
    def restore(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            done, parts = 0, []
            for some in portions(outputs):
                parts.append(put_back(some, forms.slice(done, len(some))))
                done += len(some)
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return restore(F.col(output), F.col(form))
