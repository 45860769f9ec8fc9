"""Benchmark decontamination using size-partitioned MinHash containment search.

A benchmark item has leaked into a document that contains a given fraction of its word shingles.
Jaccard similarity would miss this, since a short item is a tiny part of a long text, and so would
a fixed-length document signature. Signatures are therefore tuned to the items, which are
partitioned by size:

* An item's MinHash signature consists of its smallest shingle hashes. The partition's upper size
  bound sets its length: a few more hashes than an item of that size may be missing, so there are
  no false negatives. Shingles that are common in the benchmark rank last; otherwise each
  occurrence would join to every item that contains them.
* A document's signature for a partition consists of its hashes up to the largest one used by the
  partition's items, so it grows with the document.
* A document is only matched against partitions whose items can fit in it. If it contains enough of
  an item's signature, the pair is verified by comparing the exact text of their shingles.

Everything is a Spark expression. If the benchmark is small enough to broadcast, the corpus is only
scanned. Otherwise the joins shuffle, and adaptive query execution handles skewed hashes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltline.functions.names import make_unique_name
from siltline.operators.broadcast import broadcast_if_small
from siltline.session import materialize

# Signature hashes in addition to the number a leaked item may be missing. With two, a single
# common phrase does not turn every document that contains it into a candidate.
_EXTRA_SIGNATURE_HASHES = 2
# A shingle is considered common if it occurs in more than this many items.
_COMMON_SHINGLE_THRESHOLD = 8


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` pairs whose ``containment`` reaches the threshold.

    Containment is ``n_shared`` divided by ``n_shingles``, the item's distinct shingle count. Words
    are lowercased runs of letters, marks and digits. A text shorter than a shingle counts as one
    shingle, so such an item only matches documents with exactly the same word sequence.

    Texts that are null or have no words match nothing, and long texts are never truncated. Rows
    with duplicate or null ids are compared individually, and the best match per pair is reported.
    Other columns are ignored. The result is empty if either input is empty.
    """
    best = F.max(F.struct("containment", "n_shared", "n_shingles")).alias("best")
    leaks = _find_leaks_by_row(docs, items, threshold, shingle_words)
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Drop rows in whose own text :func:`find_leaks` finds an item. Other rows are unchanged."""
    key = make_unique_name("row_key", docs.columns)
    leaked = _find_leaks_by_row(docs, items, threshold, shingle_words).select(
        F.col("row_key").alias(key)
    )
    return docs.join(
        broadcast_if_small(leaked.distinct()), _row_key() == F.col(key), "left_anti"
    )


def _find_leaks_by_row(
    docs: DataFrame, items: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold lies above 0 and up to 1, and a shingle has words"
        )
    texts = docs.select("doc_id", _row_key().alias("row_key"), "text")
    shingles = materialize(_item_shingles(items, width))
    candidates = materialize(
        _candidates(texts, _signatures(shingles, threshold), threshold, width)
    )
    candidate_keys = broadcast_if_small(candidates.select("row_key").distinct())

    # Compare shingles as rows to avoid copying a text for each of its candidates.
    candidate_shingles = candidates.join(shingles, "item")
    return (
        _with_shingles(texts.join(candidate_keys, "row_key", "left_semi"), width)
        .join(broadcast_if_small(shingles.select("shingle").distinct()), "shingle")
        .select("doc_id", "row_key", "shingle")
        .distinct()
        .join(candidate_shingles, ["row_key", "shingle"])
        .groupBy("doc_id", "row_key", "item", "item_id", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("containment") >= threshold)
    )


def _item_shingles(items: DataFrame, width: int) -> DataFrame:
    """Return the distinct shingles of each distinct item, with their count in ``n_shingles``."""
    keyed = items.select("item_id", _row_key("item_id").alias("item"), "text")
    shingles = (
        _with_shingles(keyed, width)
        .select("item_id", "item", "shingle", "hash")
        .distinct()
    )
    n_shingles = F.count("*").over(Window.partitionBy("item"))
    return shingles.where(F.col("shingle") != "").withColumn("n_shingles", n_shingles)


def _signatures(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return one row per item signature ``hash``, with the hits ``required`` of a candidate.

    A size partition covers items from half its ``upper_size`` up to that size.
    """

    def max_misses(size_col: str) -> Column:
        return F.col(size_col) - F.floor(F.col(size_col) * threshold)

    common = (
        shingles.groupBy("hash")
        .count()
        .where(F.col("count") > _COMMON_SHINGLE_THRESHOLD)
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy("count", "hash"))
    length = F.least(max_misses("upper_size") + _EXTRA_SIGNATURE_HASHES, "n_shingles")
    return broadcast_if_small(
        shingles.join(common, "hash", "left")
        .withColumn("upper_size", F.pow(2, F.length(F.bin("n_shingles"))).cast("long"))
        .withColumn("turn", rank)
        .where(F.col("turn") <= length)
        .select(
            "item",
            "hash",
            "upper_size",
            (length - max_misses("n_shingles")).alias("required"),
        )
    )


def _candidates(
    texts: DataFrame, index: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return the ``row_key`` and ``item`` pairs whose signatures share enough hashes."""
    # A document's per-partition signatures are prefixes of the longest one, so it covers them all.
    max_hash = F.lit(index.agg(F.max("hash")).first()[0]).cast("long")
    return (
        _with_shingles(texts, width)
        .where(F.col("hash") <= max_hash)
        .join(index, "hash")
        .where(F.col("n_places") >= F.floor(F.col("upper_size") / 2 * threshold))
        .groupBy("row_key", "item", "required")
        .agg(F.count_distinct("hash").alias("hits"))
        .where(F.col("hits") >= F.col("required"))
        .select("row_key", "item")
    )


def _row_key(id_col: str = "doc_id") -> Column:
    """Build a row key from the text hash and id, since the id may be null or duplicated."""
    text = F.col("text").cast("string")
    return F.concat_ws(":", F.xxhash64(text), F.col(id_col).cast("string"))


def _with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Explode each text into ``n_places`` rows, each with one ``shingle`` and its ``hash``."""
    words = F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}\p{M}\p{N}]+")
    # Words past the end of a short text are null, which concat_ws and xxhash64 skip.
    ngram = [F.get("words", F.col("place") + offset) for offset in range(width)]
    return (
        texts.withColumn("words", F.array_remove(words, ""))
        .withColumn("n_places", F.greatest(F.array_size("words") - width + 1, F.lit(1)))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("n_places") - 1)))
        .withColumns({"shingle": F.concat_ws(" ", *ngram), "hash": F.xxhash64(*ngram)})
    )
