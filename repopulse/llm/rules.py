"""Rule-based quality verdicts on documents and on the hosts they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.stored import stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def with_rule_metrics(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with the counts that the rules look at; a null text counts as empty.

    A word belongs to a repeat if it stands in a 5-word window that occurs twice or more in
    its text. Windows are compared by 64-bit hashes; only texts with equal hashes are looked
    at further: the hashes are sorted with their places, and the places with an equal
    neighbour cover the repeated words.
    """
    text = F.coalesce(text_col, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    counted = docs.select("*", F.array_remove(F.split(text, SPACES), "").alias("_words"),
                          lines.alias("_lines"))
    n = F.size("_words")
    windows = F.slice(F.arrays_zip(*[F.slice("_words", k, n) for k in range(1, 6)]), 1, n - 4)
    counted = counted.select(
        "*", n.cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint")
        .alias("n_dup_lines"),
        F.when(n > 5, F.transform(windows, lambda w: F.xxhash64(w))).alias("_windows"))
    counted = counted.drop("_words", "_lines").withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i: x["h"].eqNullSafe(F.get("_sorted", i)["h"])
    repeated = F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + 5).alias("reach"),
                              (a["n"] + i + 5 - F.greatest(i, a["reach"])).alias("n")))
    return counted.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("bigint")
                              ).drop("_windows", "_sorted")


def fails_rules() -> Column:
    """Under 10 words, or over a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def host_verdicts(failures: DataFrame, most: float = 0.5) -> DataFrame:
    """Each host's shrunken failure rate and whether it stays at or under ``most``.

    ``failures`` has host, n and failed (counts). The beta prior is fitted to the rates of all
    hosts by their mean and variance, so a host with few documents is judged by what is usual
    and needs much evidence to be dropped. The prior counts as 10 to 1000 documents, the more
    the less hosts differ.
    """
    rate = F.col("failed") / F.col("n")
    prior = failures.agg((F.sum("failed") / F.sum("n")).alias("mean"),
                         F.var_samp(rate).alias("spread"))
    strength = F.least(F.greatest(F.coalesce(
        F.try_divide(F.col("mean") * (1 - F.col("mean")), F.col("spread")) - 1, F.lit(1000.0)),
        F.lit(10.0)), F.lit(1000.0))
    prior = prior.select("mean", strength.alias("strength"))  # one row
    shrunk = (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n")
                                                                      + F.col("strength"))
    return (failures.join(F.broadcast(prior)).withColumn("host_rate", shrunk)
            .select("host", "host_rate", (F.col("host_rate") <= most).alias("host_kept")))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", most: float = 0.5) -> DataFrame:
    """Rule counts and verdict of each document; documents of a bad host go with it.

    A document is kept if it passes the rules itself and the shrunken failure rate of its host
    is at most ``most``. Documents without a host form one host. One row for each row of
    ``docs``, repeated ones too; an empty or null text fails. Columns: ``id_col``, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, host_rate.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                       F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"))
    judged = stored(with_rule_metrics(rows, "_text").drop("_text")
                    .withColumn("base_failed", fails_rules()), "rules")
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"),
                                       F.count_if("base_failed").alias("failed"))
    return (judged.join(host_verdicts(hosts, most), "host")
            .select(F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols",
                    "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("host_kept")).alias("kept"), "host_rate"))
