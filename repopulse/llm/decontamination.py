"""Finding benchmark passages in training documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.stored import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything but letters, digits and characters beyond ASCII, in lower-cased text.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark shingles broadcast at a time, under 1 KB each; larger benchmarks take more scans.
SHINGLES_AT_ONCE = 200_000


def plain_words(text: Column) -> Column:
    """Words of ``text`` with A-Z lower-cased; none for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS)
    return F.array_remove(parts, "")


def _shingles(words: Column, sizes: list[int]) -> Column:
    """At each position, the words from there on that the longest shingle needs."""
    later = [F.slice(words, k + 1, F.size(words)) for k in range(max(sizes))]
    return F.arrays_zip(*[x.alias(f"w{k}") for k, x in enumerate(later)])


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3,
                           id_col: str = "doc_id", text_col: str = "text",
                           item_id_col: str = "item_id", item_text_col: str = "text"
                           ) -> DataFrame:
    """Which words of each document stand in a passage of a benchmark item.

    Each ``window`` consecutive words of an item are a sequence of ``shingle``-word shingles, all
    of which a document must contain. One scan notes where the documents have shingles of the
    benchmark and so counts how rare each is. A document is then joined with a window only on the
    necessary prefix of the window's shingles in order of rarity, the rarest. Its place in the
    window bounds where the window starts and ends in the document, and the shingles there are
    compared one by one. An item with fewer words is one window.

    One row for each row of ``docs``: ``id_col``, n_words, n_hit (words inside any found
    window), n_items, items (ids as sorted strings), contaminated, text_key (a hash of the
    text). Null and empty texts have no words and no hits. Items without words or without an id
    match nothing; repeated items count once. Other columns are left out.
    """
    words = plain_words(F.col(item_text_col))
    n = F.size("words")
    windows = (items.select(F.col(item_id_col).cast("string").alias("item"), words.alias("words"))
               .where("item IS NOT NULL AND size(words) > 0")
               .select("item", F.explode(F.when(n <= window, F.array("words")).otherwise(
                   F.transform(F.sequence(F.lit(1), n - window + 1),
                               lambda i: F.slice("words", i, window)))).alias("passage"))
               .groupBy("passage").agg(F.sort_array(F.collect_set("item")).alias("items")))
    size = F.least(F.size("passage"), F.lit(shingle))
    sizes = sorted(r[0] for r in windows.select(size).distinct().collect()) or [shingle]
    windows = windows.select("passage", "items", size.alias("size"), F.transform(
        F.sequence(F.lit(1), F.size("passage") - size + 1),
        lambda i: F.xxhash64(F.slice("passage", i, size))).alias("keys"))
    keys = (windows.select("size", F.explode("keys").alias("key")).distinct())
    parts = max(1, -(-keys.count() // SHINGLES_AT_ONCE))

    read = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                       plain_words(F.col(text_col)).alias("words"))
    positions = read.select("id", "text_key", F.size("words").alias("n_words"), F.posexplode_outer(
        _shingles(F.col("words"), sizes)).alias("position", "at"))

    def noted(k: int, p: int) -> DataFrame:
        """Where documents have benchmark shingles; the first time, also a row per document."""
        begins = (F.coalesce("position", F.lit(0)) == 0) & F.lit(k == sizes[0] and p == 0)
        known = F.broadcast(keys.where((F.col("size") == k) & (F.pmod("key", F.lit(parts)) == p)))
        words = F.array(*[F.col("at")[f"w{i}"] for i in range(k)])
        return (positions.withColumn("key", F.xxhash64(words)).join(known, "key", "left")
                .where(begins | F.col("size").isNotNull())
                .select("id", "text_key", "n_words", begins.alias("begins"), F.when(
                    F.col("size").isNotNull(), F.struct("size", "position", "key")).alias("at")))

    marked = stored(reduce(DataFrame.union, [noted(k, p) for k in sizes for p in range(parts)])
                    .groupBy("id", "text_key")
                    .agg(F.first("n_words").cast("bigint").alias("n_words"),
                         F.count_if("begins").alias("rows"),
                         F.sort_array(F.collect_set("at")).alias("at")), "decontamination")
    places = marked.select("id", "text_key", "n_words", F.posexplode("at").alias("k", "x"))
    seen = places.groupBy("x.size", "x.key").agg(F.count("*").alias("seen"))
    rarest = (windows.select("*", F.posexplode("keys").alias("offset", "key"))
              .join(seen, ["size", "key"])
              .groupBy("size", "keys").agg(F.min(F.struct("seen", "key", "offset")).alias("rarest"),
                                           F.first(F.size("passage")).alias("length"))
              .select(F.col("rarest.key").alias("rare"), "rarest.offset", F.col("size").alias("of"),
                      "keys", "length"))
    # Only numbers go through this join; a document's places are looked at once, afterwards.
    start = F.col("x.position") - F.col("offset")
    possible = (places.join(rarest, (F.col("x.key") == F.col("rare")) & (F.col("x.size") == F.col("of")))
                .where((start >= 0) & (start + F.col("length") <= F.col("n_words"))
                       & (F.col("k") >= F.col("offset")))
                .groupBy("id", "text_key").agg(F.collect_list(F.struct(
                    start.alias("start"), (start + F.col("length")).alias("end"),
                    (F.col("k") - F.col("offset")).alias("k"), F.col("of").alias("size"), "keys"))
                    .alias("possible")))
    same = (F.col("d.id").eqNullSafe(F.col("h.id"))
            & (F.col("d.text_key") == F.col("h.text_key")))

    def stands_there(p: Column) -> Column:
        return F.slice("at", p["k"] + 1, F.size(p["keys"])) == F.transform(
            p["keys"], lambda key, i: F.struct(p["size"].alias("size"),
                                               (p["start"] + i).alias("position"), key.alias("key")))

    found = stored(marked.alias("d").join(possible.alias("h"), same)
                   .select("d.id", "d.text_key", F.filter("possible", stands_there).alias("found"))
                   .where("size(found) > 0"), "decontamination")
    passages = F.array_distinct(F.transform("found", lambda p: F.struct(
        p["size"].alias("size"), p["keys"].alias("keys"))))
    named = (found.select("id", "text_key", F.explode(passages).alias("p"))
             .select("id", "text_key", "p.*").join(windows, ["size", "keys"])
             .select("id", "text_key", F.explode("items").alias("item"))
             .groupBy("id", "text_key").agg(F.sort_array(F.collect_set("item")).alias("items")))
    spans = F.sort_array(F.transform("found", lambda p: F.struct(
        p["start"].alias("start"), p["end"].alias("end"))))
    hits = (found.select("id", "text_key", spans.alias("hits")).alias("d")
            .join(named.alias("h"), same).select("d.*", "items"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n")),
        lambda a, h: F.struct(
            F.greatest(a["reach"], h["end"]).alias("reach"),
            (a["n"] + F.greatest(h["end"] - F.greatest(h["start"], a["reach"]), F.lit(0)))
            .alias("n")))
    # Equal rows share a group; each of them is given back.
    return (marked.drop("at").alias("d").join(hits.alias("h"), same, "left")
            .select("d.*", "hits", F.coalesce("items", F.array().cast("array<string>"))
                    .alias("items"), F.explode(F.sequence(F.lit(1), "rows")))
            .select(F.col("id").alias(id_col), "n_words",
                    F.coalesce(covered["n"], F.lit(0)).cast("bigint").alias("n_hit"),
                    F.size("items").cast("bigint").alias("n_items"), "items",
                    F.col("hits").isNotNull().alias("contaminated"), "text_key"))
