"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item has leaked into a document that contains a set share of its distinct word shingles. As the
document may be thousands of times longer, their Jaccard similarity says nothing, and two signatures
of equal length would hardly ever agree. So only the items are sketched, and a document is probed
for their min-hashes: the share that it holds estimates the containment, whatever its length.

Items are partitioned by their number of shingles. From its size bound, each partition gets the
signature length at which a leaked item cannot escape the search. Candidates are then verified on
the shingles themselves. All of it runs in built-in functions.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    ceil,
    col,
    concat_ws,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    row_number,
    struct,
    xxhash64,
)

from claimsift.llm.frames import materialize_lookup, stored, unique_column_name
from claimsift.sources.scratch import broadcast_if_small, force_shuffle_join


@dataclass(frozen=True)
class LeakSettings:
    """An item has leaked if a document has ``percent`` of its shingles of ``shingle_words`` words.

    A document becomes a candidate with ``votes`` of the item's min-hashes. More votes take longer
    signatures and give fewer false candidates, but never change the result.
    """

    shingle_words: int = 5
    percent: int = 75
    votes: int = 3

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.votes) < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"cannot search for leaks with {self}")


DEFAULT_SETTINGS = LeakSettings()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row per ``doc_id`` and leaked ``item_id``, with the exact ``containment``.

    Words are runs of letters and digits in lower case, so neither case nor punctuation hides a
    leak. Whole texts are searched. An item shorter than a shingle is one shingle of its own width.
    A text that is null or has no words, on either side, matches nothing. Rows equal in id and text
    count once; a null id is an id like any other, and different texts under one id are judged
    apart. A containment at the threshold is a leak. Columns other than the ids and ``text`` are
    ignored.
    """
    return _match_benchmark_items(docs, benchmark, settings).select(
        col("doc.id").alias("doc_id"),
        col("item.id").alias("item_id"),
        col("size").alias("item_shingles"),
        col("shared").alias("shared_shingles"),
        (col("shared") / col("size")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The rows, unchanged, in which ``find_leaks`` finds nothing."""
    name = unique_column_name(docs, "leaked")
    leaked = (
        _match_benchmark_items(docs, benchmark, settings)
        .select(col("doc").alias(name))
        .distinct()
    )
    return docs.join(
        materialize_lookup(leaked), _row_key("doc_id") == col(name), "left_anti"
    )


def compute_item_signatures(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """The lowest hashes among each ``item``'s shingles, and how many a leak must have.

    A partition holds the sizes up to a power of two. A leak lacks at most ``missing`` shingles of
    such an item, so of any ``missing + votes`` it must have ``votes``. That holds for any choice,
    so shingles that several items share, such as a question's template, are taken last.
    """
    size_bound = F.pow(2, ceil(log2("size")))
    missing = floor(size_bound * (100 - settings.percent) / 100)
    length = least(missing + settings.votes, col("size"))
    spread = stored(items.groupBy("hash").agg(F.count("*").alias("items")))
    place = row_number().over(Window.partitionBy("item").orderBy("items", "hash"))
    ranked = items.join(force_shuffle_join(spread), "hash").withColumn("place", place)
    needed = greatest(length - missing, lit(1)).alias("needed")
    return ranked.filter(col("place") <= length).select("hash", "item", needed)


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    width = settings.shingle_words
    texts = docs.select(_row_key("doc_id").alias("doc"), "text")
    questions = benchmark.select(_row_key("item_id").alias("item"), "text")
    size = F.count("*").over(Window.partitionBy("item"))
    items = stored(
        _explode_shingles(questions, "item", width).distinct().withColumn("size", size)
    )
    lengths = items.select(F.size(F.split("shingle", " "))).distinct().collect()
    widths = sorted(length for (length,) in lengths) or [width]

    def shingles_of(some: DataFrame) -> DataFrame:
        return reduce(
            DataFrame.union, (_explode_shingles(some, "doc", own) for own in widths)
        )

    hits = shingles_of(texts).join(
        materialize_lookup(compute_item_signatures(items, settings)), "hash"
    )
    votes = hits.groupBy("doc", "item", "needed").agg(
        count_distinct("hash").alias("votes")
    )
    candidates = stored(
        votes.filter(col("votes") >= col("needed")).select("doc", "item")
    )

    suspects = texts.join(
        broadcast_if_small(candidates.select("doc")), "doc", "left_semi"
    )
    known = materialize_lookup(items.select("hash").distinct())
    present = shingles_of(suspects).join(known, "hash", "left_semi")
    sought = candidates.join(broadcast_if_small(items), "item")
    keys = ["doc", "shingle"]
    found = sought.join(
        force_shuffle_join(present.select(*keys).distinct()), keys, "left_semi"
    )
    counted = found.groupBy("doc", "item", "size").agg(F.count("*").alias("shared"))
    return counted.filter(100 * col("shared") >= settings.percent * col("size"))


def _row_key(id_column: str) -> Column:
    return struct(col(id_column).alias("id"), xxhash64("text").alias("text_hash"))


def _explode_shingles(texts: DataFrame, key: str, width: int) -> DataFrame:
    """One row per run of ``width`` words: its text as ``shingle``, and its ``hash``.

    Fewer words make one run. The nulls that pad it change neither its text nor its hash.
    """
    words = array_remove(F.split(lower("text"), r"[^\p{L}\p{N}]+"), "")
    # Generating the one array keeps the optimizer from repeating the split for every use of it.
    split = texts.select(key, explode(array(words)).alias("words"))
    count = greatest(F.size("words") - width + 1, least(F.size("words"), lit(1)))
    names = [f"word_{n}" for n in range(width)]
    shifted = [
        F.slice("words", n + 1, count).alias(name) for n, name in enumerate(names)
    ]
    return split.select(key, inline(arrays_zip(*shifted))).select(
        key, concat_ws(" ", *names).alias("shingle"), xxhash64(*names).alias("hash")
    )
