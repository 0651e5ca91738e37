"""How far the wording of each source departs from the others of its language.

Every source of a language is a row of term counts.  All pairs of rows are
compared, and each row with the whole language, by a divergence of smoothed
term shares in whole numbers, so results are exact.

1. Words are counted per source and term; terms found in too few documents of
   their language are dropped.  The others form an index by term: which sources
   use it, and how often.
2. The index is cut into blocks of terms.  In a block each source takes its own
   terms one after another, follows the index to the sources that share them,
   and adds to an array with a place for each peer (Gustavson's scheme for sparse
   products).  Pairs of entries are never written out, only one sum for each pair
   of sources and block.
3. A source without a term still has a smoothed share of it.  All terms first
   count as if neither source had them; what each source's own terms change, and
   what shared ones change again, is added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.text_arrays import ASCII_LETTERS, find_words, hash_words, separators_except, text_slices
from claimwise.plans.storage import stored

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Index entries in one block, on average.
BLOCK_ENTRIES = 250_000
_SEPARATORS = separators_except(ASCII_LETTERS)
_FOUND = "lang string, source string, part string, item string, value long"


def _runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins."""
    new = np.zeros(len(sorted_keys[0]), bool)
    new[:1] = True
    for key in sorted_keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after another."""
    shift = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - shift, lengths)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, source, term, n, documents)`` for runs of texts, from rows ``(text, lang, source)``."""
    for batch in batches:
        lang, source = (batch.column(i).dictionary_encode() for i in (1, 2))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        for texts in text_slices(pc.ascii_lower(batch.column(0))):
            words = find_words(texts, _SEPARATORS)
            if not len(words.row):
                continue
            codes = hash_words(texts, words)
            # Once for each text and term, then for each group and term.
            order = np.lexsort((codes, words.row))
            first = _runs(words.row[order], codes[order])
            counts, at = np.diff(first, append=len(order)), order[first]
            own = group[texts.first_row + words.row[at]]
            again = np.lexsort((codes[at], own))
            begins = _runs(own[again], codes[at][again])
            word = at[again][begins]
            lengths = words.end[word] - words.start[word]
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            row = pa.array(texts.first_row + words.row[word])
            yield pa.record_batch(
                [
                    batch.column(1).take(row), batch.column(2).take(row),
                    pa.StringArray.from_buffers(
                        len(word), pa.py_buffer(offsets), pa.py_buffer(texts.data[_ranges(words.start[word], lengths)])
                    ),
                    pa.array(np.add.reduceat(counts[again], begins)), pa.array(np.diff(begins, append=len(again))),
                ],
                ["lang", "source", "term", "n", "documents"],
            )


def smoothed_share(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``1 + floor(10^9 (count + 2) / (total + 2 terms))``, by long division so that no product overflows."""
    rest, share = np.asarray(counts, np.int64) + 2, 0
    for _ in range(3):
        share = share * 1000 + rest * 1000 // (total + 2 * terms)
        rest = rest * 1000 % (total + 2 * terms)
    return 1 + share


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)^2 / (p + q))`` of shares."""
    return (p - q) ** 2 // (p + q)


def _compare_block(top: int):
    """Sums over one block of terms for each pair of sources, and each source's most telling terms in it."""

    def compare(key: tuple, index: pa.Table, sources: pa.Table) -> pa.Table:
        names, totals = sources["source"].to_pylist(), sources["total"].to_pylist()
        terms, lang_total = sources["terms"][0].as_py(), sources["lang_total"][0].as_py()
        size = len(names)
        rows, sums = [], np.zeros((size, size), np.int64)
        if len(index):
            index = index.combine_chunks()
            term, users = index["term"].combine_chunks(), index["users"].combine_chunks()
            starts = users.offsets.to_numpy().astype(np.int64)
            starts, entries = starts - starts[0], users.flatten()
            degree = np.diff(starts)
            who = pc.index_in(entries.field("source"), pa.array(names, pa.string())).to_numpy().astype(np.int64)
            n = entries.field("n").to_numpy()
            term_of = np.repeat(np.arange(len(term)), degree)
            absent = np.array([smoothed_share(0, t, terms) for t in totals])
            share = np.empty(len(n), np.int64)
            by_source = np.argsort(who, kind="stable")
            bounds = np.searchsorted(who[by_source], np.arange(size + 1))
            for g in range(size):
                own = by_source[bounds[g] : bounds[g + 1]]
                share[own] = smoothed_share(n[own], totals[g], terms)
            usual = smoothed_share(np.add.reduceat(n, starts[:-1]), lang_total, terms)
            for g in range(size):
                own, neither = by_source[bounds[g] : bounds[g + 1]], divergence(absent[g], absent)
                # As if no source had any term, then with the terms of this one.
                sums[g] += len(term) * neither
                values, times = np.unique(share[own], return_counts=True)
                for a in range(0, len(values), 1024):
                    changed = divergence(values[a : a + 1024, None], absent) - neither
                    change = (times[a : a + 1024, None] * changed).sum(0)
                    sums[g] += change
                    sums[:, g] += change
                # Scatter the terms of this source over all that share them.
                reach = degree[term_of[own]]
                peer = _ranges(starts[term_of[own]], reach)
                mine, theirs, h = np.repeat(share[own], reach), share[peer], who[peer]
                np.add.at(sums[g], h, (
                    divergence(mine, theirs) - divergence(mine, absent[h]) - divergence(absent[g], theirs) + neither[h]
                ))
                more = own[share[own] > usual[term_of[own]]]
                value = divergence(share[more], usual[term_of[more]])
                if len(more) > top:
                    # All terms as good as the last one that counts, whose names decide.
                    enough = value >= np.partition(value, len(value) - top)[len(value) - top]
                    more, value = more[enough], value[enough]
                found = zip((-value).tolist(), term.take(pa.array(term_of[more])).to_pylist())
                found = sorted(found, key=lambda x: (x[0], x[1].encode()))[:top]
                rows += [(names[g], "term", item, -v) for v, item in found]
        rows += [(names[g], "pair", names[h], int(sums[g, h])) for g in range(size) for h in range(size) if g != h]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table([
            pa.array([key[0].as_py()] * len(rows), pa.string()),
            *(pa.array(c, pa.string()) for c in columns[:3]), pa.array(columns[3], pa.int64()),
        ], ["lang", "source", "part", "item", "value"])

    return compare


def source_divergence(
    documents: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Per language and source: its divergence from each peer, and the terms it uses most beyond the language.

    Terms are runs of letters and of characters beyond ASCII, without the case
    of A to Z; those in fewer than ``min_documents`` documents of a language are
    left out.  Rows of ``part`` 'pair' name another source of the language as
    ``item`` and the sum of :func:`divergence` over all terms as ``value``;
    rows of ``part`` 'term' name one of the ``top`` terms whose share is above
    that in the language.  ``rank`` counts from 1 within a part, largest value
    first, then by the bytes of ``item``.

    A NULL text, language or source is an empty one.  Repeated rows are
    documents of their own.  A source without terms still has peers; a language
    with one source gives no pairs.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    counts = texts.mapInArrow(
        _count_terms, "lang string, source string, term string, n long, documents long"
    ).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    index = stored(
        counts.groupBy("lang", "term").agg(
            F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("users")
        ).where(F.col("documents") >= min_documents).drop("documents"),
        "term_index",
    )

    entries = index.select("lang", F.explode("users").alias("user")).groupBy("lang", F.col("user.source").alias("source")).agg(
        F.sum("user.n").alias("total"), F.count(F.lit(1)).alias("entries")
    )
    sizes = index.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    whole = Window.partitionBy("lang")
    sources = stored(
        texts.select("lang", "source").distinct().join(entries, ["lang", "source"], "left").join(sizes, "lang", "left")
        .fillna(0).withColumns({
            "lang_total": F.sum("total").over(whole),
            "blocks": F.greatest(F.lit(1), F.ceil(F.sum("entries").over(whole) / F.lit(block_entries))).cast("int"),
        }),
        "term_sources",
    )
    blocks = sources.select("lang", "blocks").distinct()
    dealt = index.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int"))
    peers = sources.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = dealt.select("lang", "block", "term", "users").groupBy("lang", "block").cogroup(
        peers.select("lang", "block", "source", "total", "terms", "lang_total").groupBy("lang", "block")
    )
    summed = found.applyInArrow(_compare_block(top), _FOUND).groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value")
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
