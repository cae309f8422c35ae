"""Learning which documents to keep from a few labelled ones."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.stored import stored

#: Labelled documents, and as many unlabelled ones, that the classifiers learn from at most.
TRAINING_DOCUMENTS = 20_000
ROUNDS = 2
#: Scores from which a view passes its label on to the other.
CONFIDENT = (0.03, 0.99)
#: Words that the content view looks at: those whose presence says most about the label.
TELLING_WORDS = 1000
LAYOUT = ["size", "lines", "capitals", "figures", "marks", "variety", "word_size"]
VIEWS = ("content", "page")


def with_features(docs: DataFrame, text_col: str, page_cols: list[str]) -> DataFrame:
    """``docs`` with its words (``_words``) and page features: where it is from and its layout."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text),
                                                                            F.lit(1))
    words = F.array_remove(F.split(F.lower(text), r"[\s\p{Punct}]+"), "")
    docs = docs.withColumn("_distinct", F.array_distinct(words)).withColumn(
        "_n", F.size(F.split(text, " ")))
    return docs.select(
        "*", F.col("_distinct").alias("_words"),
        F.array(*[F.concat_ws("=", F.lit(c), F.col(f"`{c}`").cast("string"))
                  for c in page_cols]).alias("_page"),
        F.log1p(F.length(text)).alias("size"),
        (F.size(F.split(text, "\n")) / F.col("_n")).alias("lines"),
        share("[A-Z]").alias("capitals"), share("[0-9]").alias("figures"),
        share(r"[#*$%&|<>!]").alias("marks"), (F.size("_distinct") / F.col("_n")).alias("variety"),
        (F.length(text) / F.col("_n")).alias("word_size")).drop("_distinct", "_n")


def _logit(column: str) -> Column:
    p = F.greatest(F.least(vector_to_array(F.col(column))[1], F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def telling_words(examples: DataFrame) -> list[str]:
    """Words found clearly more often under one label than under the other, best first."""
    n = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    bad, good = (F.count_if(F.col("label") == k) / n[k] for k in (0.0, 1.0))
    counts = (examples.select("label", F.explode("_words").alias("word")).groupBy("word")
              .agg((F.abs(bad - good) / F.sqrt(F.count("*"))).alias("weight"),
                   F.count("*").alias("n")))
    best = counts.where("n >= 3").orderBy(F.desc("weight"), "word").limit(TELLING_WORDS)
    return [r["word"] for r in best.collect()] or ["the"]


def _learner(view: str, words: list[str]) -> Pipeline:
    if view == "content":
        known = CountVectorizerModel.from_vocabulary(words, "_words", "_content")
        inputs = [known.setBinary(True)]
    else:
        inputs = [HashingTF(inputCol="_page", outputCol="_from", binary=True, numFeatures=1024),
                  VectorAssembler(inputCols=["_from", *LAYOUT], outputCol="_page_all")]
    column = "_content" if view == "content" else "_page_all"
    return Pipeline(stages=[*inputs, LogisticRegression(
        featuresCol=column, labelCol="label", weightCol="weight", maxIter=20, regParam=0.002,
        probabilityCol=f"_{view}_p", rawPredictionCol=f"_{view}_r",
        predictionCol=f"_{view}_y")])


def _sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of the id."""
    share = int(min(1.0, most / max(1, rows.count())) * 1_000_000)
    return rows.where(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1_000_000)) < share)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                page_cols: list[str]):
    """A function that adds ``score`` to rows with features: the chance that one is worth keeping.

    ``labels`` has the id and ``label`` (1 keep, 0 reject). One classifier sees the words, the
    other the page's origin and layout. In each round, documents without a label that one of
    them is sure of join the examples of the other. A fifth of the labelled documents is held
    out of all that; on it, a logistic regression calibrates and weighs the two views.
    """
    page = [c for c in page_cols if c in docs.columns]
    rows = docs.select(id_col, text_col, *[c for c in page if c not in (id_col, text_col)])
    known = _sample(labels.groupBy(id_col).agg(F.min("label").cast("double").alias("label")),
                    id_col, TRAINING_DOCUMENTS)
    unknown = _sample(rows.join(labels, id_col, "left_anti"), id_col, TRAINING_DOCUMENTS)
    rows = rows.join(known, id_col).unionByName(unknown.withColumn("label", F.lit(None)
                                                                   .cast("double")))
    rows = stored(with_features(rows, text_col, page).drop(text_col).withColumn(
        "fold", F.pmod(F.xxhash64(id_col, F.lit("fold")), F.lit(5))), "quality")
    seen = rows.where("label IS NOT NULL AND fold != 0").withColumn("weight", F.lit(1.0))
    if seen.select("label").distinct().count() < 2:
        return lambda data: data.withColumn("score", F.lit(1.0))
    examples = dict.fromkeys(VIEWS, seen)
    words = telling_words(seen)
    models: dict[str, PipelineModel] = {}
    for turn in range(ROUNDS + 1):
        models = {v: _learner(v, words).fit(examples[v]) for v in VIEWS}
        if turn < ROUNDS:
            for view, other in (VIEWS, VIEWS[::-1]):
                p = vector_to_array(F.col(f"_{view}_p"))[1]
                sure = (models[view].transform(rows.where("label IS NULL"))
                        .where((p < CONFIDENT[0]) | (p > CONFIDENT[1]))
                        .withColumn("label", (p > 0.5).cast("double"))
                        .withColumn("weight", F.lit(0.3)))
                examples[other] = seen.unionByName(sure.select(seen.columns))

    weigher = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_{v}_logit" for v in VIEWS], outputCol="_views"),
        LogisticRegression(featuresCol="_views", labelCol="label", probabilityCol="_p",
                           rawPredictionCol="_r", predictionCol="_y", regParam=0.001)])

    def views(data: DataFrame) -> DataFrame:
        scored = reduce(lambda d, v: models[v].transform(d), VIEWS, data)
        return scored.withColumns({f"_{v}_logit": _logit(f"_{v}_p") for v in VIEWS})

    held_out = views(rows.where("label IS NOT NULL AND fold = 0"))
    if held_out.select("label").distinct().count() < 2:
        held_out = views(seen)
    combined = weigher.fit(held_out.select("label", *[f"_{v}_logit" for v in VIEWS]))
    return lambda data: combined.transform(views(data)).withColumn(
        "score", vector_to_array(F.col("_p"))[1])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", page_cols: tuple[str, ...] = ("lang", "source"),
                  least: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` and ``kept`` (a score of ``least`` or more), by co-training.

    See ``fit_quality``. Every row and column stays; null texts count as empty, null page
    columns as a value of their own. Without labels of both kinds every score is 1.
    """
    model = fit_quality(docs, labels, id_col, text_col, list(page_cols))
    columns = [c for c in docs.columns if c not in ("score", "kept")]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"),
                         F.col(text_col).alias("_text"),
                         *[F.col(c) for c in page_cols if c in docs.columns])
    page = [c for c in page_cols if c in docs.columns]
    scored = model(with_features(packed, "_text", page))
    return scored.select(*[F.col("_row")[c].alias(c) for c in columns], "score",
                         (F.col("score") >= least).alias("kept"))
