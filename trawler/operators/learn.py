"""Models trained with Spark ML: POI category from name, fetch failure risk,
and markup templates of fetched pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def holdout_flag(key: str, seed: int = 17, percent: int = 25) -> F.Column:
    """Deterministic hold-out choice from a hash of the key, independent of content."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(100)) < F.lit(percent)


def char_ngrams(col: str, max_n: int = 3) -> F.Column:
    """Character 1- to ``max_n``-grams of a string, as an array."""
    c = F.col(col)
    n = F.length(c)

    def grams_of(k: int) -> F.Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1))),
                           lambda i: F.concat(F.lit(f"{k}:"), F.substring(c, i, k)))

    return F.concat(*[grams_of(k) for k in range(1, max_n + 1)])


@dataclass
class TypeClassifier:
    model: PipelineModel
    accuracy: float
    n_train: int
    n_held_out: int


def train_type_classifier(labelled: DataFrame, text_col: str = "name", label_col: str = "type",
                          features: int = 1 << 16) -> PipelineModel:
    """Multinomial naive Bayes over hashed character 1- to 3-grams of the name."""
    stages = [
        StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=features),
        NaiveBayes(modelType="multinomial", smoothing=0.1, featuresCol="features", labelCol="label"),
    ]
    model = Pipeline(stages=stages).fit(labelled.withColumn("grams", char_ngrams(text_col)))
    labels = model.stages[0].labels
    # Scoring needs no label, so rows with an unknown or empty one are kept.
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    return PipelineModel(stages=[*model.stages[1:], to_label])


def predict_type(model: PipelineModel, rows: DataFrame, text_col: str = "name") -> DataFrame:
    """Rows with ``predicted_label`` added."""
    scored = model.transform(rows.withColumn("grams", char_ngrams(text_col)))
    return scored.drop("grams", "features", "rawPrediction", "probability", "prediction", "label")


def poi_type_classifier(stored: DataFrame, model_path: str | None = None,
                        seed: int = 17, percent: int = 25) -> tuple[DataFrame, TypeClassifier]:
    """Learn the category from the name; predict it for every page with a name.

    Labelled pages are those with non-empty name and type; ``percent`` of
    them (by URL hash) are held out before training. Output:
    ``url, predicted_type, held_out`` plus the fitted model and its held-out
    accuracy.
    """
    named = stored.filter(F.col("name") != "").withColumn("held_out_raw", holdout_flag("url", seed, percent))
    labelled = named.filter(F.col("type") != "")
    train = labelled.filter(~F.col("held_out_raw"))
    model = train_type_classifier(train.select("name", "type"))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = predict_type(model, named.select("url", "name", "type", "held_out_raw"))
    held = F.col("held_out_raw") & (F.col("type") != "")
    out = scored.select("url", F.col("predicted_label").alias("predicted_type"), held.alias("held_out"),
                        F.col("type"))
    acc_row = (out.filter(F.col("held_out"))
               .agg(F.avg((F.col("predicted_type") == F.col("type")).cast("double")), F.count(F.lit(1)))
               .first())
    n_train = train.count()
    info = TypeClassifier(model, float(acc_row[0] or 0.0), n_train, int(acc_row[1]))
    return out.select("url", "predicted_type", "held_out"), info


def url_shape_features(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Tokens describing a URL's shape: host, path words with digits masked, query keys."""
    u = F.col(url_col)
    host = F.lower(F.regexp_extract(u, r"://([^/?#]*)", 1))
    path = F.regexp_replace(F.regexp_extract(u, r"://[^/?#]*([^?#]*)", 1), r"[0-9]+", "0")
    query_keys = F.regexp_extract_all(u, F.lit(r"[?&]([^=&#]+)="), 1)
    tokens = F.concat(F.array(F.concat(F.lit("host="), host)),
                      F.transform(F.split(path, "/"), lambda p: F.concat(F.lit("path="), p)),
                      F.transform(query_keys, lambda k: F.concat(F.lit("q="), k)),
                      F.array(F.concat(F.lit("len="), (F.length(u) / 100).cast("int").cast("string"))))
    return df.withColumn("tokens", tokens)


def fetch_failure_model(per_url: DataFrame, outcomes: DataFrame, model_path: str | None = None,
                        seed: int = 23, percent: int = 25) -> tuple[DataFrame, dict]:
    """Logistic regression predicting that a URL fails all attempts, from its shape.

    ``per_url``: ``url, n_rows``; ``outcomes``: ``url, ok``. Output per URL:
    ``url, n_rows, failed, p_fail, held_out``; the metrics give held-out
    accuracy and the base failure rate, for ordering or skipping fetches.
    """
    data = (per_url.join(outcomes.select("url", "ok"), "url", "left")
            .withColumn("failed", (~F.coalesce(F.col("ok"), F.lit(False))).cast("double"))
            .withColumn("held_out", holdout_flag("url", seed, percent)))
    data = url_shape_features(data)
    pipe = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16),
        LogisticRegression(featuresCol="features", labelCol="failed", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(data.filter(~F.col("held_out")))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = (model.transform(data)
              .withColumn("p_fail", vector_to_array("probability")[1])
              .select("url", "n_rows", F.col("failed").cast("boolean").alias("failed"), "p_fail", "held_out",
                      "prediction"))
    m = (scored.filter(F.col("held_out"))
         .agg(F.avg(((F.col("prediction") == 1.0) == F.col("failed")).cast("double")).alias("accuracy"),
              F.avg(F.col("failed").cast("double")).alias("base_rate"), F.count(F.lit(1)).alias("n"))
         .first())
    metrics = {"accuracy": float(m["accuracy"] or 0.0), "base_rate": float(m["base_rate"] or 0.0),
               "n_held_out": int(m["n"])}
    return scored.drop("prediction"), metrics


def markup_template(xml_col: str = "xml") -> F.Column:
    """A signature of a page's markup skeleton: its start tags with class names, text removed."""
    tags = F.regexp_extract_all(F.col(xml_col), F.lit(r'<([A-Za-z_][\w.-]*)(?:[^>]*?\sclass="([^"]*)")?'), 0)
    skeleton = F.array_join(F.transform(tags, lambda t: F.regexp_replace(t, r'\s(?!class=)[\w.-]+="[^"]*"', "")),
                            "")
    return F.substring(F.sha2(skeleton, 256), 1, 16)


def page_template_clusters(pages: DataFrame) -> DataFrame:
    """Successful pages grouped by markup template.

    ``pages``: ``url, attempt, xml, name`` (name '' when extraction found
    nothing); copies of an answer count once. Output per template: pages, hosts, an example URL and the
    share of pages where the POI name came out empty, which points at
    layouts that break extraction.
    """
    # Copies are identical: they collapse once the markup has become a signature, so no page is shuffled.
    t = (pages.filter(F.col("xml").isNotNull())
         .select("url", "attempt", "name", markup_template("xml").alias("template_id"))
         .dropDuplicates(["url", "attempt"]))
    return (t.groupBy("template_id")
            .agg(F.count(F.lit(1)).alias("n_pages"),
                 F.countDistinct(F.lower(F.regexp_extract(F.col("url"), r"://([^/?#]*)", 1))).alias("n_hosts"),
                 F.min("url").alias("example_url"),
                 F.avg((F.col("name") == "").cast("double")).alias("empty_name_share")))
