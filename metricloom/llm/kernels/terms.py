"""Pre-aggregate term counts by language and source within each task, before the shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metricloom.llm.kernels import arrays, words

# Number of partial count rows a task buffers before merging and emitting them.
HELD_ROWS = 1 << 18

_GROUP = ["lang", "source"]
# A term is a sequence of ASCII letters and non-ASCII characters, with A-Z lowercased.
_LETTERS = bytes(
    b if b > 127 or chr(b).isalpha() else words.SPACE for b in range(256)
).lower()


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term (``count``) and document (``documents``) frequencies for each group."""
    buffered = []
    for chunk in arrays.iter_text_chunks(batches):
        buffered.append(_count_batch_terms(chunk))
        if sum(map(len, buffered)) >= HELD_ROWS:
            yield from _merge_counts(buffered)
            buffered = []
    if buffered:
        yield from _merge_counts(buffered)


def _count_batch_terms(rows: pa.RecordBatch) -> pa.RecordBatch:
    rows = rows.sort_by([(name, "ascending") for name in _GROUP])
    lang, source = (
        np.asarray(pc.dictionary_encode(rows[name]).indices) for name in _GROUP
    )
    group_ids = (
        np.cumsum(arrays.run_start_mask(lang) | arrays.run_start_mask(source)) - 1
    )

    tokens = words.split(rows["text"], _LETTERS)
    terms = tokens.spellings().dictionary_encode()
    term_doc_keys = np.sort(
        np.asarray(terms.indices, np.int64) * len(rows)
        + arrays.segment_ids(tokens.counts)
    )
    run_starts, counts = arrays.runs(term_doc_keys)
    term_ids, doc_ids = np.divmod(term_doc_keys[run_starts], len(rows))
    group_starts, doc_counts = arrays.runs(term_ids * len(rows) + group_ids[doc_ids])
    return pa.record_batch(
        {
            **{name: rows[name].take(doc_ids[group_starts]) for name in _GROUP},
            "term": terms.dictionary.take(term_ids[group_starts]).cast(pa.binary()),
            "count": np.add.reduceat(counts, group_starts),
            "documents": doc_counts,
        }
    )


def _merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(partial_counts)
    grouped = table.group_by([*_GROUP, "term"], use_threads=False)
    sums = grouped.aggregate([("count", "sum"), ("documents", "sum")])
    return sums.rename_columns(table.column_names).to_batches(1 << 16)
