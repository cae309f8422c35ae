"""Finding and redacting personal data and secrets in texts."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.stored import stored

# Every pattern runs in linear time: a run of characters is tried once, from its first one or
# from the end of the match before, and isn't given back.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for the pattern to be tried.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"(?:[0-9][\x20-]?+){13}",
         "phone": r"\+[0-9]"}
#: High-recall patterns whose matches the model judges.
PROPOSALS = {
    "contact": r"(?<![^\s@])[^\s@]++@[^\s@]++",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().+-]{0,3}+[0-9]){5,30}+(?![0-9A-Za-z])",
    "secret": r"(?i)(?:token|secret|password|passwd|pwd|bearer|api[_\x20-]?key|access[_\x20-]?key)"
              r"[\"']?[\s=:]{1,3}+[\"']?[^\s\"',;]{6,}+",
    "code": r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){3,7}+"
               r"(?:\x20?[0-9A-Z]{1,3})?+(?![0-9A-Za-z])",
}
#: Kinds of proposals that say nothing new where a base span covers a part of them.
SAME_AS_BASE = ("contact", "number")
#: What the model learns to redact. # stands for a figure, ~ and ^ for a small and a capital
#: letter, % for a hexadecimal figure, $ for a capital letter or figure and * for any letter or
#: figure, each drawn anew.
PERSONAL = (
    "~~~~~~@~~~~~~~~", "~~~~.~~~~~~@~~~~~", "~~~~##@~~~~~~",
    "(0##) ###-####", "(###) ###-####", "0## ### ## ##", "0## ########", "0##-#######",
    "###-###-####", "00## ### #######", "0#### ######", "###.###.####", "###-##-####",
    "password: ~~~~~~##", "password=^~~~~###", "Password: *#*********", "passwd=~~~##~~~",
    "pwd=~~~~~####", 'token = "' + "%" * 40 + '"', "token: " + "*" * 24, "secret=" + "*" * 32,
    "api_key: " + "*" * 32, 'API key "' + "*" * 20 + '"', "access_key=" + "*" * 20,
    "Bearer " + "*" * 40, "AKIA" + "$" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 48,
    "xoxb-##########-" + "*" * 24, "*" * 40,
    "DE## #### #### #### #### ##", "DE" + "#" * 20, "GB## ^^^^ #### #### #### ##",
    "FR## #### #### #### #### #### ###", "NL##^^^^##########",
)
#: What looks like it and is to stay, written in the same way.
HARMLESS = (
    "~~~~~~@#.#.#", "#@~~~", "~~~~()@~~~~", "##@##",
    "20##-##-##", "20##-##-## ##", "##.##.20##", "19##-20##", "19## - 20##", "#######", "########",
    "##########", "#" * 13, "#" * 16, "0" + "#" * 15, "#### ####", "#### #### #### ####",
    "#.###.###", "##.###.###", "### ### ###",
    "#.#.#.#.#", "# # # # # #", "# + # - # + #", "978-#-##-######-#",
    "token ~~~~~~~~", "password ~~~~~~~~~", "secret ~~~~~~", "bearer ~~~~~~~", "tokens: ~~~~~~~~",
    "secret: ~~~~~~~~~", "passwords ~~~~~~~",
    "commit " + "%" * 40, "sha256:" + "%" * 64, "md5 " + "%" * 32, "%" * 40, "%" * 32,
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%", "~~~~~/~~~~~~/20##/##", "~~~~~~-~~~~-~~~~~~~-##",
    "~~~~~~~_~~~~~~~_##", "^~~~~~~^~~~~~~~^~~~#",
    "^^## ^^^^ ^^^^ ^^^^ ^^^^", "^^##^^^^^^^^^^^^",
)
DRAWN = {"#": "0123456789", "~": "abcdefghijklmnopqrstuvwxyz", "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
         "%": "0123456789abcdef", "$": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
         "*": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"}
#: Places in documents that each example is put into, about; chosen by a hash.
CONTEXTS = 200
#: Share of right redactions that a threshold must reach on held-out examples.
PRECISION = 0.98
SPAN = "struct<start:int,end:int,value:string>"


def matches(text: Column, pattern: str) -> Column:
    """All matches as (start, end, value), in characters; what lies between them is split off."""
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    begin = lambda a, x: a["at"] + F.length(x["gap"])
    end = lambda a, x: begin(a, x) + F.coalesce(F.length(x["value"]), F.lit(0))
    return F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
        lambda a, x: F.struct(end(a, x).alias("at"), F.when(
            x["value"].isNull(), a["spans"]).otherwise(F.array_append(a["spans"], F.struct(
                begin(a, x).alias("start"), end(a, x).alias("end"), x["value"].alias("value"))))
            .alias("spans")), lambda a: a["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have a right check digit."""
    doubled = lambda x, i: F.when(i % 2 == 0, x).otherwise(2 * x - F.when(x > 4, 9).otherwise(0))
    figures = F.transform(F.split(F.reverse(digits(value)), ""),
                          lambda x, i: doubled(F.coalesce(x.try_cast("int"), F.lit(0)), i))
    return F.aggregate(figures, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = lambda x: F.coalesce(F.ltrim(x, F.lit("0")).try_cast("int"), F.when(
            F.ltrim(x, F.lit("0")) == "", 0).otherwise(256))
        return F.forall(F.split(value, r"\."), lambda x: part(x) <= 255)
    if kind == "card":
        return F.length(digits(value)).between(13, 19) & passes_luhn(value)
    return F.length(digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def _features(kind: Column, x: Column, text: Column) -> list[Column]:
    """Format of a proposed span and its surroundings, as numbers."""
    value, count = x["value"], lambda p: F.regexp_count(x["value"], F.lit(p))
    before = F.substring(text, F.greatest(x["start"] - 13, F.lit(1)), F.least(x["start"],
                                                                              F.lit(14)))
    return [c.cast("double") for c in (
        *[kind == k for k in PROPOSALS], F.length(value), F.length(digits(value)),
        count("[a-z]"), count("[A-Z]"), count("[g-zG-Z]"), count(r"[ ().-]+"), count(r"\."),
        count("[/_]"), count("[0-9]+"), F.rlike(value, F.lit(r"^(?:\(|0)")),
        F.rlike(value, F.lit(r"(?:^|[^0-9])(?:19|20)[0-9]{2}(?:$|[^0-9])")),
        F.rlike(value, F.lit(r"^[(]?[0-9]{3}[) .-]+[0-9]{2,3}[ .-][0-9]{4}")),
        F.rlike(value, F.lit("@.*[a-z]{2}")), count("[=:]"),
        F.rlike(before, F.lit(r"[=:]\s?[\"']?$")), F.rlike(before, F.lit("[A-Za-z]$")),
        F.rlike(F.substring(text, x["end"] + 1, F.lit(1)), F.lit("[A-Za-z0-9]")),
        F.rlike(before, F.lit(r"(?i)(?:token|secret|passw|pwd|key|bearer)[^A-Za-z]*$")))]


def with_proposals(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with the spans of each base kind and the proposed ones with their features."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    docs = docs.withColumn("_text", text)

    def strict(kind: str, pattern: str) -> Column:
        spans = F.when(F.rlike("_text", F.lit(HINTS[kind])), matches(F.col("_text"), pattern))
        return F.filter(spans.otherwise(none), lambda x: _valid(kind, x["value"]))

    def proposed(kind: str, pattern: str) -> Column:
        spans = F.when(F.rlike("_text", F.lit(pattern)), matches(F.col("_text"), pattern))
        return F.transform(spans.otherwise(none), lambda x: F.struct(
            F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
            F.array(*_features(F.lit(kind), x, F.col("_text"))).alias("features")))

    return (docs.select("*", *[strict(k, p).alias(f"_{k}") for k, p in PATTERNS.items()])
            .withColumn("_proposed", F.concat(*[proposed(k, p) for k, p in PROPOSALS.items()])))


def _known(x: Column) -> Column:
    """Whether the base spans already say what ``x`` says."""
    return reduce(lambda a, b: a | b, [F.exists(f"_{k}", lambda s: F.when(
        x["kind"].isin(*SAME_AS_BASE), (s["start"] < x["end"]) & (x["start"] < s["end"]))
        .otherwise((s["start"] <= x["start"]) & (x["end"] <= s["end"]))) for k in PATTERNS])


def _tree(node, features: Column) -> Column:
    """A fitted tree as nested conditions on the feature array."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= float(split.threshold()),
                  _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


def made_up_examples(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Generated personal data and lookalikes between words of ``docs``.

    Columns: text, start and end of the example in it, label (1 for personal data), seed. There
    are about CONTEXTS examples of each format, whatever the size of ``docs``: a large table
    lends that many documents, a small one is used repeatedly, and an empty one lends no words.
    """
    n = docs.count()
    seed = F.xxhash64(id_col, text_col)
    chosen = F.pmod(seed, F.lit(1_000_000_000)) < int(min(1.0, CONTEXTS / max(1, n)) * 1e9)
    places = (docs.where(chosen).select(F.split(F.coalesce(F.col(text_col).cast("string"), F.lit(
        "")), " ").alias("words"), seed.alias("seed")).limit(2 * CONTEXTS)
        .union(docs.sparkSession.range(1).select(F.array(F.lit("")), F.lit(0).cast("bigint"))))
    formats = F.array(*[F.struct(F.lit(f).alias("format"), F.lit(label).alias("label"))
                        for label, some in ((1.0, PERSONAL), (0.0, HARMLESS)) for f in some])
    draw = lambda c, i: reduce(lambda other, kind: F.when(c == kind, F.substr(
        F.lit(DRAWN[kind]), (F.pmod(F.xxhash64("seed", i), F.lit(len(DRAWN[kind]))) + 1)
        .cast("int"), F.lit(1))).otherwise(other), DRAWN, c)
    at = F.pmod("seed", F.size("words")).cast("int")
    return (places.select("words", "seed", F.explode(F.sequence(
                F.lit(1), F.lit(-(-CONTEXTS // min(n + 1, CONTEXTS))))).alias("copy"))
            .select("words", "seed", "copy", F.explode(formats).alias("x"))
            .select("words", "x.*", F.xxhash64("seed", "copy", "x.format").alias("seed"))
            .select("label", "seed", F.array_join(F.transform(F.split("format", ""), draw), "")
                    .alias("value"),
                    F.right(F.array_join(F.slice("words", F.greatest(at - 4, F.lit(1)), F.least(
                        at, F.lit(5))), " "), F.lit(60)).alias("before"),
                    F.left(F.array_join(F.slice("words", at + 1, F.lit(5)), " "), F.lit(60))
                    .alias("after"))
            .select("label", "seed", F.concat_ws(" ", "before", "value", "after").alias("text"),
                    (F.length("before") + 1).alias("start"),
                    (F.length("before") + 1 + F.length("value")).alias("end")))


def fit_redactor(docs: DataFrame, id_col: str, text_col: str):
    """A function from a proposed span to whether it is to be redacted.

    Boosted trees learn from ``made_up_examples``, so what they redact does not depend on how
    much personal data ``docs`` happen to hold. A fifth of the examples is held out: for each
    kind of proposal, the threshold is the lowest score from which on PRECISION of them are right.
    """
    made = with_proposals(made_up_examples(docs, id_col, text_col), "text")
    inside = lambda x: (x["start"] < F.col("end")) & (F.col("start") < x["end"]) & ~_known(x)
    rows = stored(made.select(
        (F.pmod(F.xxhash64("seed", F.lit("hold out")), F.lit(5)) == 0).alias("held_out"), "label",
        F.explode(F.filter("_proposed", inside)).alias("x"))
        .select("held_out", "label", "x.kind", F.col("x.features").alias("f")), "personal_data")
    training = rows.where("NOT held_out")
    n = len(_features(F.lit(""), F.struct(F.lit("").alias("value"), F.lit(0).alias("start"),
                                               F.lit(0).alias("end")), F.lit("")))
    training = training.select("label", *[F.col("f")[i].alias(f"f{i}") for i in range(n)])
    assembler = VectorAssembler(inputCols=[f"f{i}" for i in range(n)], outputCol="features")
    model = GBTClassifier(labelCol="label", maxIter=12, maxDepth=4, stepSize=0.5, seed=1).fit(
        assembler.transform(training))

    def score(features: Column) -> Column:
        margin = reduce(lambda a, b: a + b, [
            _tree(tree._java_obj.rootNode(), features) * float(weight)
            for tree, weight in zip(model.trees, model.treeWeights, strict=True)])
        return 1 / (1 + F.exp(-2 * margin))

    steps = (rows.where("held_out").groupBy("kind", F.floor(score(F.col("f")) * 100).alias("s"))
             .agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect())
    limits = {}
    for kind in PROPOSALS:
        right = n_all = 0
        for row in sorted((r for r in steps if r["kind"] == kind), key=lambda r: -r["s"]):
            right, n_all = right + row["right"], n_all + row["n"]
            if right >= PRECISION * n_all:
                limits[kind] = row["s"] / 100
    # A kind whose examples can't be told apart has no limit, and none of it is redacted.
    limit = lambda kind: reduce(lambda other, k: F.when(kind == k, limits[k]).otherwise(other),
                                limits, F.lit(2.0))
    return lambda x: score(x["features"]) >= limit(x["kind"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                       ) -> DataFrame:
    """``docs`` with a column ``found``: spans (kind, start, end) of personal data and secrets.

    Emails, IP addresses, payment cards and phone numbers that follow strict rules are always
    found. High-recall patterns propose more spans, overlapping ones too, and boosted trees
    decide on them by format and context (``fit_redactor``); a proposal that only repeats a strict
    span adds nothing. The trees become plain conditions, so all texts are judged in
    one scan without a shuffle. Positions count characters, ends are exclusive, and spans are
    ordered by kind (email, ip, card, phone, then the proposals' kinds) and start. Null and empty
    texts have none. Every row and column of ``docs`` stays.
    """
    redacted = fit_redactor(docs, id_col, text_col)
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "found"]
    spans = with_proposals(docs, text_col)
    named = lambda k: F.transform(f"_{k}", lambda x: F.struct(
        F.lit(k).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    base = [named(k) for k in PATTERNS]
    added = F.transform(F.filter("_proposed", lambda x: redacted(x) & ~_known(x)),
                        lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"),
                                           x["end"].alias("end")))
    return spans.select(*columns, F.concat(*base, added).alias("found"))


def redact(text: Column, found: Column) -> Column:
    """``text`` with each found span replaced by its kind in brackets; overlaps become one."""
    ordered = F.array_sort(F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    piece = lambda a, x: F.concat(F.substring(text, a["at"] + 1, x["start"] - a["at"]),
                                  F.lit("["), F.upper(x["kind"]), F.lit("]"))
    pieces = F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
        lambda a, x: F.struct(
            F.greatest(a["at"], x["end"]).alias("at"),
            F.when(x["start"] < a["at"], a["out"]).otherwise(
                F.array_append(a["out"], piece(a, x))).alias("out")),
        lambda a: F.concat(F.array_join(a["out"], ""),
                           F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, pieces).otherwise(text)
