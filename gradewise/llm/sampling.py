"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.common import text_or_empty, uniform

#: Longer texts are scored like all others but not used for fitting, which bounds what the
#: driver has to hold.
LONGEST_FITTED = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    key: str = "doc_id", text: str = "text", longest: int = LONGEST_FITTED) -> pa.Table:
    """Up to ``per_class`` texts of either class, with columns ``text``, ``label`` and
    ``weight``: how many labelled rows of its class each stands for.

    The choice depends only on the keys, so it repeats. Rows with a null key or label are
    not used. A key counts once however often it occurs: with its highest label, and the
    first of its texts in alphabetical order. ``labels`` must hold only rows that may be
    learnt from.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()) \
        .groupBy(F.col(key).alias("__key")).agg(F.max((F.col(label) > 0).cast("int")).alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for value, size in sizes.items():
        share = F.when(F.col("label") == value, 1.5 * per_class / size).otherwise(share)
    chosen = known.where(uniform("__key", seed=5) < share)
    texts = docs.select(F.col(key).alias("__doc"), text_or_empty(text).alias("text")) \
        .where(F.length("text") <= longest) \
        .join(F.broadcast(chosen), F.col("__doc") == F.col("__key")) \
        .groupBy("__key", "label").agg(F.min("text").alias("text")) \
        .select("text", "label", F.xxhash64("__key").alias("order"))
    found = texts.toArrow().sort_by([("order", "ascending"), ("text", "ascending")])
    parts = []
    for value in (0, 1):
        part = found.filter(pc.equal(found["label"], value)).slice(0, per_class).select(["text", "label"])
        weight = sizes.get(value, 0) / max(len(part), 1)
        parts.append(part.append_column("weight", pa.array([weight] * len(part), pa.float64())))
    return pa.concat_tables(parts).combine_chunks()
