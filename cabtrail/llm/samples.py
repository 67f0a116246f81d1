"""Size-bounded samples of labelled texts for training classifiers."""

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from cabtrail.llm.documents import hash_fraction
from cabtrail.operators.joins import broadcast_if_small
from cabtrail.scratch import short_lived, stage

MAX_LABELS = 1_000


class LabelledSample(NamedTuple):
    """Deduplicated ``texts`` in random order, with ``targets`` indexing into the sorted ``labels``.

    ``counts`` holds the row count of each label in the full dataset.
    """

    texts: pa.Array
    targets: np.ndarray
    labels: list
    counts: np.ndarray


def collect_balanced_sample(
    labelled: DataFrame, max_docs: int, max_chars: int, docs: DataFrame | None = None
) -> LabelledSample:
    """Collect a hash-based stratified sample, splitting ``max_docs`` and ``max_chars`` evenly by label.

    ``labelled`` must have ``doc_id`` and ``label``, plus ``text`` unless ``docs`` supplies it.
    Rows without a label or text are dropped. Texts are never truncated, so a label's last text may
    exceed its character budget.
    """
    labelled = labelled.filter("label IS NOT NULL")
    counts = dict(
        labelled.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"A classifier can learn at most {MAX_LABELS} labels")
    label_share = 1 / max(len(counts), 1)
    rates = {label: label_share * max_docs / count for label, count in counts.items()}
    sampled = labelled.filter(
        hash_fraction(*labelled.columns) < _lookup_by_label(rates)
    )
    with short_lived():
        if docs is not None:
            sampled = docs.select("doc_id", "text").join(
                broadcast_if_small(stage(sampled)), "doc_id"
            )
        candidates = sampled.select("label", "text").filter("text != ''").distinct()
        candidates = stage(
            candidates.selectExpr(
                "*", "xxhash64(text, label) AS turn", "length(text) AS chars"
            )
        )
        n_docs = Counter()
        n_chars = Counter()
        hash_cutoffs = {}
        for label, row_hash, text_length in (
            candidates.drop("text").orderBy("turn").take(2 * max_docs)
        ):
            if (
                n_docs[label] < label_share * max_docs
                and n_chars[label] < label_share * max_chars
            ):
                n_docs[label] += 1
                n_chars[label] += text_length
                hash_cutoffs[label] = row_hash
        rows = (
            candidates.filter(col("turn") <= _lookup_by_label(hash_cutoffs))
            .toArrow()
            .sort_by("turn")
        )
    labels = sorted(hash_cutoffs)
    targets = pc.index_in(
        rows["label"], pa.array(labels, rows["label"].type)
    ).to_numpy()
    totals = np.array([counts[label] for label in labels])
    return LabelledSample(rows["text"].combine_chunks(), targets, labels, totals)


def _lookup_by_label(mapping: dict) -> Column:
    if not mapping:
        return lit(None)
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[
        col("label")
    ]
