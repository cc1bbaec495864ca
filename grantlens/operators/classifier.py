"""Technology-section classifier for abstracts: split, train, evaluate, predict.

The split is reproducible (ordered by the MD5 of the patent id) and
stratified per section; ranks within a section come from
:func:`rank_within_groups`, so a section holding most abstracts is still
spread over many tasks. The model is an MLlib pipeline (tokenise, drop stop
words, count, IDF, multinomial logistic regression with class weights)
saved as a ``PipelineModel`` and reused when one is already saved.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    IndexToString,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grantlens.operators.clean import CleanTables
from grantlens.operators.ranking import rank_within_groups

TEST_SHARE = 0.2
# Word tokens: runs of two or more word characters, lower-cased by the tokenizer.
TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def abstract_training_set(tables: CleanTables, test_share: float = TEST_SHARE) -> DataFrame:
    """Classified patents with a non-blank abstract, split into 'train' and 'test'.

    Within each section (or over all rows when some section has fewer than
    two rows) rows are ordered by the hex MD5 of the patent id, ties by id;
    the first ceil(test_share * n) are 'test'.
    """
    rows = (
        tables.patents.where(F.col("cpc_section").isNotNull())
        .select("patent_id", "cpc_section")
        .join(tables.g_abstract.where(F.col("abstract_text").isNotNull()), "patent_id")
        .select("patent_id", "cpc_section", "abstract_text", F.md5("patent_id").alias("_h"))
    ).checkpoint()
    sizes = rows.groupBy("cpc_section").agg(F.count(F.lit(1)).alias("_n"))
    # One row per section: the window holds a bounded number of rows.
    stratified = sizes.select(
        F.min("_n").over(Window.partitionBy()).alias("_smallest"), "cpc_section", "_n"
    )
    keyed = rows.join(stratified, "cpc_section").select(
        "patent_id",
        "cpc_section",
        "abstract_text",
        "_h",
        F.when(F.col("_smallest") >= 2, F.col("cpc_section")).otherwise(F.lit("")).alias("_stratum"),
    )
    ranked = rank_within_groups(keyed, ["_stratum"], ["_h", "patent_id"], "_rank")
    stratum_size = keyed.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_m"))
    return ranked.join(stratum_size, "_stratum").select(
        "patent_id",
        "cpc_section",
        "abstract_text",
        F.when(F.col("_rank") <= F.ceil(F.col("_m") * F.lit(test_share)), F.lit("test"))
        .otherwise(F.lit("train"))
        .alias("split"),
    )


def class_weights(train: DataFrame) -> DataFrame:
    """(label, train_rows, class_weight) with weight n / (classes * n_label)."""
    counts = train.groupBy(F.col("cpc_section").alias("label")).agg(
        F.count(F.lit(1)).alias("train_rows")
    )
    # One row per label: the window holds a bounded number of rows.
    everyone = Window.partitionBy()
    return counts.select(
        "label",
        F.col("train_rows").cast("long"),
        (
            F.sum("train_rows").over(everyone)
            / (F.count(F.lit(1)).over(everyone) * F.col("train_rows"))
        ).alias("class_weight"),
    )


def _pipeline(n_train: int, max_terms: int, max_iter: int) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="cpc_section", outputCol="label", stringOrderType="alphabetAsc"),
            RegexTokenizer(
                inputCol="abstract_text", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True
            ),
            StopWordsRemover(inputCol="tokens", outputCol="words"),
            CountVectorizer(inputCol="words", outputCol="tf", vocabSize=max_terms),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                weightCol="weight",
                family="multinomial",
                maxIter=max_iter,
                regParam=1.0 / max(n_train, 1),
                standardization=False,
            ),
        ]
    )


def train_abstract_classifier(
    training_set: DataFrame, model_path: str, max_terms: int = 10000, max_iter: int = 1000
) -> tuple[PipelineModel, DataFrame]:
    """Fit and save the classifier on the 'train' rows, or load the one saved at ``model_path``.

    Returns the model and the per-label training summary.
    """
    train = training_set.where(F.col("split") == "train").select("patent_id", "cpc_section", "abstract_text")
    weights = class_weights(train)
    if _saved(training_set, model_path):
        return PipelineModel.load(model_path), weights
    weighted = train.join(
        F.broadcast(weights.select(F.col("label").alias("cpc_section"), F.col("class_weight").alias("weight"))),
        "cpc_section",
    ).checkpoint()
    n_train = weighted.count()
    model = _pipeline(n_train, max_terms, max_iter).fit(weighted)
    model.write().overwrite().save(model_path)
    return model, weights


def _labels(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labelsArray[0])


def _predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Add ``predicted_label`` and ``confidence`` (its probability) to rows with text.

    Unlabelled text skips the first stage, the label indexer.
    """
    scored = texts
    for stage in model.stages[1:]:
        scored = stage.transform(scored)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=_labels(model))
    return to_label.transform(scored).withColumn(
        "confidence", F.array_max(vector_to_array("probability"))
    )


def classify_abstracts(model: PipelineModel, abstracts: DataFrame) -> DataFrame:
    """Most probable section and its probability per abstract; blank text gives (NULL, 0.0)."""
    has_text = F.coalesce(F.regexp_replace("abstract_text", r"\s", "") != "", F.lit(False))
    with_text = abstracts.where(has_text).select("patent_id", "abstract_text")
    without = abstracts.where(~has_text).select(
        "patent_id", F.lit(None).cast("string").alias("prediction"), F.lit(0.0).alias("confidence")
    )
    predicted = _predict(model, with_text).select(
        "patent_id", F.col("predicted_label").alias("prediction"), "confidence"
    )
    return predicted.unionByName(without)


def classifier_metrics(model: PipelineModel, training_set: DataFrame) -> DataFrame:
    """Confusion matrix over the model's labels (zero-filled) and accuracy on the 'test' rows."""
    spark = training_set.sparkSession
    test = training_set.where(F.col("split") == "test").select("patent_id", "cpc_section", "abstract_text")
    predicted = classify_abstracts(model, test.select("patent_id", "abstract_text"))
    pairs = test.select("patent_id", F.col("cpc_section").alias("actual")).join(
        predicted.select("patent_id", F.col("prediction").alias("predicted")), "patent_id"
    )
    counts = pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    labels = _labels(model)
    # The grid is the model's label set squared: fixed by the model, not the data.
    grid = spark.createDataFrame(
        [(a, p) for a in labels for p in labels], "actual string, predicted string"
    )
    cells = grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )
    # Over all test rows, those of a label unknown to the model included.
    right = F.count_if(F.col("actual").eqNullSafe(F.col("predicted"))).cast("double")
    accuracy = pairs.agg(F.try_divide(right, F.count(F.lit(1)).cast("double")).alias("accuracy"))
    return cells.crossJoin(F.broadcast(accuracy)).orderBy("actual", "predicted")


def _saved(df: DataFrame, path: str) -> bool:
    sc = df.sparkSession.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p)


# Reference SQL (DuckDB), appended to the clean-table CTEs ----------------------

TRAINING_SET_CTE = """
, rows AS (SELECT p.patent_id, p.cpc_section, a.abstract_text FROM patents p JOIN g_abstract a ON p.patent_id = a.patent_id
           WHERE p.cpc_section IS NOT NULL AND a.abstract_text IS NOT NULL),
strat AS (SELECT *, CASE WHEN (SELECT min(n) FROM (SELECT count(*) AS n FROM rows GROUP BY cpc_section)) >= 2
                         THEN cpc_section ELSE '' END AS stratum FROM rows),
training_set AS (
  SELECT patent_id, cpc_section, abstract_text,
         CASE WHEN row_number() OVER (PARTITION BY stratum ORDER BY md5(patent_id), patent_id)
                   <= ceil(0.2 * count(*) OVER (PARTITION BY stratum)) THEN 'test' ELSE 'train' END AS split
  FROM strat)
"""

ABSTRACT_TRAINING_SET_SQL = TRAINING_SET_CTE + "SELECT * FROM training_set"

TRAIN_ABSTRACT_CLASSIFIER_SQL = TRAINING_SET_CTE + """
SELECT cpc_section AS label, count(*)::BIGINT AS train_rows,
       (sum(count(*)) OVER ())::DOUBLE / (count(*) OVER () * count(*)) AS class_weight
FROM training_set WHERE split = 'train' GROUP BY cpc_section
"""
