"""Near copies: documents whose sets of word n-grams have a high Jaccard similarity.

The documents and their n-grams form a sparse incidence matrix; the product
of that matrix with its transpose holds every pair's overlap. Only blocks of
the product that can hold a similar pair are computed:

1. Documents with equal sets are one row of the matrix.
2. A document's size bounds how many of its n-grams a similar one can lack.
   Documents with more n-grams of their own than that link with nothing. A
   slice of the columns shows it for most documents.
3. The n-grams of the others are ordered from rare to frequent. Similar
   documents share one of their rarest, one more than the bound. Documents
   that do are candidates, and linked candidates form clusters. Passages
   that many documents share come last, so they link no clusters.
4. Each cluster is cut into blocks of rows. A task multiplies one pair of
   blocks, drops the pairs below the overlap that their sizes demand, and
   returns a spanning forest of the rest, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterstream.llm.components import connected
from meterstream.llm.tables import by_key, flat_text, read_table, row_slices, small_batches, stored, text_or_empty
from meterstream.llm.words import shingles, split_words

#: N-grams in one block of the matrix product.
BLOCK_NGRAMS = 1_500_000


def _ngram_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    data, offsets = flat_text(column)
    for low, high in row_slices(offsets):
        words = split_words(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        for k in range(high - low):
            yield shingles(words.hash[words.first[k] : words.first[k + 1]], size)


def _describe(batches: Iterable[pa.RecordBatch], size: int, similarity: int) -> Iterator[pa.RecordBatch]:
    """Size and digest of each document's set, and its n-grams in a slice of the columns.

    The slice holds somewhat more than the share of n-grams that a similar document can lack.
    """
    end = np.uint64(min(0.05 + 1.25 * (100 - similarity) / 100, 0.99) * 2**64)
    for batch in batches:
        counts, digests, found = [], [], [np.zeros(0, np.uint64)]
        for ngrams in _ngram_sets(batch.column("text"), size):
            counts.append(len(ngrams))
            digests.append(hashlib.blake2b(ngrams.tobytes(), digest_size=16).digest())
            found.append(ngrams[: np.searchsorted(ngrams, end)].copy())
        ends = np.cumsum([len(own) for own in found])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), lists], ["doc", "n", "digest", "slice"])


def _incidence(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row for each n-gram of each document, with the size of the document's set."""
    for batch in batches:
        docs, low = batch.column("doc").to_numpy(), 0
        for part in _parts(_ngram_sets(batch.column("text"), size)):
            sizes = np.array([len(ngrams) for ngrams in part])
            columns = np.repeat(docs[low : low + len(part)], sizes), np.repeat(sizes, sizes), np.concatenate(part).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["doc", "n", "ngram"])
            low += len(part)


def _parts(sets: Iterable[np.ndarray], most: int = 1 << 18) -> Iterator[list[np.ndarray]]:
    """The sets in lists that end once they hold ``most`` n-grams."""
    part, held = [], 0
    for ngrams in sets:
        part.append(ngrams)
        held += len(ngrams)
        if held >= most:
            yield part
            part, held = [], 0
    if part:
        yield part


def _clusters(texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """``node`` and ``component`` of the documents that share one of their rarest n-grams."""
    incidence = texts.mapInArrow(partial(_incidence, size=size), "doc long, n long, ngram long")
    # Both tables of n-grams are stored, so that a frequent one can be split when it is joined.
    shared = stored(incidence.groupBy("ngram").agg(F.count("*").alias("many")).where("many > 1"))
    own = Window.partitionBy("doc")
    rarest = stored(
        incidence.join(shared, "ngram")
        .withColumn("place", F.row_number().over(own.orderBy("many", "ngram")))
        .withColumn("unshared", F.col("n") - F.count("*").over(own))
        .where(F.col("unshared") + F.col("place") <= _most_lacking(similarity) + 1)
        .select("doc", "ngram")
    )
    heads = stored(rarest.groupBy("ngram").agg(F.min("doc").alias("head"), F.count("*").alias("many")).where("many > 1").drop("many"))
    return connected(rarest.join(heads, "ngram").select(F.col("doc").alias("a"), F.col("head").alias("b")))


def _most_lacking(similarity: int) -> "F.Column":
    """How many of a document's ``n`` n-grams a similar document can lack."""
    return F.expr(f"n * {100 - similarity} div 100")


def multiply(left: list[np.ndarray], right: list[np.ndarray], similarity: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``left``, the rows of ``right`` at or over the similarity.

    A blocked sparse product: columns that many rows have are multiplied as a
    dense matrix, the others through their lists of rows.
    """
    n_left, n_right = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    columns, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row_left, row_right = np.repeat(np.arange(len(left)), n_left), np.repeat(np.arange(len(right)), n_right)
    place_left, place_right = place[: len(row_left)], place[len(row_left) :]
    many = np.bincount(place_right, minlength=len(columns))
    dense = np.flatnonzero(many * 4 > max(32, len(right)))
    dense_at = np.full(len(columns), -1)
    dense_at[dense] = np.arange(len(dense))

    def matrix(rows: np.ndarray, places: np.ndarray, height: int) -> np.ndarray:
        out, own = np.zeros((height, len(dense)), np.float32), dense_at[places]
        out[rows[own >= 0], own[own >= 0]] = 1
        return out

    whole = matrix(row_right, place_right, len(right)).T
    order = np.argsort(place_right, kind="stable")
    listed, begin = row_right[order], np.cumsum(many) - many
    ends = np.cumsum(n_left)
    step = max(1, 2_000_000 // max(1, len(right)))
    for low in range(0, len(left), step):
        high = min(len(left), low + step)
        span = slice(ends[low] - n_left[low], ends[high - 1])
        rows, places = row_left[span] - low, place_left[span]
        overlap = matrix(rows, places, high - low) @ whole
        light = (dense_at[places] < 0) & (many[places] > 0)
        rows, places = rows[light], places[light]
        for cut in np.array_split(np.arange(len(rows)), 1 + int(many[places].sum()) // 4_000_000):
            times = many[places[cut]]
            inner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            partner = listed[np.repeat(begin[places[cut]], times) + inner]
            overlap += np.bincount(np.repeat(rows[cut], times) * len(right) + partner, minlength=overlap.size).reshape(overlap.shape)
        sizes = n_left[low:high, None] + n_right[None, :]
        linked = (100 + similarity) * np.rint(overlap).astype(np.int64) >= similarity * sizes
        for k in range(high - low):
            yield low + k, np.flatnonzero(linked[k])


def _forest(batches: Iterable[pa.RecordBatch], size: int, similarity: int) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks: links that span what it connects, and each document's number of linked documents."""
    for table in by_key(batches, ["cluster", "low_block", "high_block"]):
        table = table.take(np.unique(table["doc"].to_numpy(), return_index=True)[1]).combine_chunks()
        docs, copies = table["doc"].to_numpy(), table["copies"].to_numpy()
        sets = list(_ngram_sets(table["text"], size))
        low, high, block = (table[k].to_numpy() for k in ("low_block", "high_block", "block"))
        left = np.flatnonzero(block == low)
        right = left if low[0] == high[0] else np.flatnonzero(block == high)
        if not len(left) or not len(right):
            continue
        label, links = np.arange(len(docs)), np.zeros(len(docs), np.int64)
        for row, partners in multiply([sets[k] for k in left], [sets[k] for k in right], similarity):
            own, partners = left[row], right[partners]
            partners = partners[partners != own]
            links[own] += copies[partners].sum()
            if left is not right:
                links[partners] += copies[own]
            met = np.unique(label[np.append(partners, own)])
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
        found = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(docs[found]), pa.array(docs[label[found]]), pa.array(links[found])], ["a", "b", "links"])


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, similarity: int = 80, block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """Each document's ``n_shingles``, ``component_id`` and ``n_links``.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Two documents link when the Jaccard similarity of their sets
    of ``size``-word n-grams is at least ``similarity`` percent (50 to 100); a
    document with fewer words has its whole sequence as its one n-gram.
    ``component_id`` is the smallest identifier that links reach and
    ``n_links`` the number of documents linked with. Null or wordless texts
    have an empty set and link with nothing. Rows with a null identifier keep
    their set size, and their component is null. Rows that repeat an
    identifier are copies of each other. An empty table gives no rows, and
    other columns are not read.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), text_or_empty(text_col).alias("text"))
    described = stored(texts.mapInArrow(partial(_describe, size=size, similarity=similarity), "doc long, n long, digest binary, slice array<long>"))
    same = stored(
        described.where("n > 0 and doc is not null").groupBy("digest").agg(F.min("doc").alias("doc"), F.count("*").alias("copies"), F.first("n").alias("n"))
    )
    lone = described.select("doc", F.explode("slice").alias("ngram")).groupBy("ngram").agg(F.count("*").alias("many"), F.min("doc").alias("doc")).where("many = 1")
    unshared = lone.groupBy("doc").agg(F.count("*").alias("unshared"))
    likely = same.join(unshared, "doc", "left").where(F.coalesce("unshared", F.lit(0)) <= _most_lacking(similarity))
    texts = stored(texts.join(likely.select("doc"), "doc").dropDuplicates(["doc"]))
    clusters = _clusters(texts, size, similarity)
    found = clusters.select(F.col("node").alias("doc"), F.col("component").alias("cluster")).join(same.select("doc", "n", "copies"), "doc")
    blocks = found.groupBy("cluster").agg(F.ceil(F.sum("n") / F.lit(block_ngrams)).cast("int").alias("blocks"))
    dealt = stored(
        found.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc", "copies", "cluster", "block", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"))
    )
    keys = ["cluster", "low_block", "high_block"]
    pairs = texts.join(dealt, "doc").repartition(*keys).sortWithinPartitions(*keys)
    forest = stored(pairs.mapInArrow(partial(_forest, size=size, similarity=similarity), "a long, b long, links long"))
    links = forest.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    components = connected(forest.select("a", "b")).withColumnRenamed("node", "first")
    classes = same.withColumnRenamed("doc", "first").join(components, "first", "left").join(links, "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return described.select("doc", "n", "digest").join(classes.where("links > 0"), "digest", "left").select(
        F.col("doc").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"),
        F.when(F.col("doc").isNotNull(), F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with at least 90 percent of their three-word n-grams in common."""
    return near_copies(read_table(spark, tables_dir, "documents"), size=3, similarity=90)
