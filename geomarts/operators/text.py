"""Text analyses of names and descriptions: term counts, tf-idf terms and a category classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.functions.coords import grid_index, parse_coordinate
from geomarts.functions.dates import date_class
from geomarts.operators.events import with_taxonomy

# A term is a maximal run of Unicode letters.
LETTER_RUN = r"\p{L}+"


def terms(text) -> F.Column:
    """Lower-cased letter runs of at least two letters, in order of appearance."""
    c = F.col(text) if isinstance(text, str) else text
    runs = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(LETTER_RUN), 0)
    # Lower-casing can lengthen a letter, so the length is that of the text as written.
    return F.transform(F.filter(runs, lambda t: F.length(t) >= 2), lambda t: F.lower(t))


def description_term_counts(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per (group, term): total occurrences and rows containing the term.

    Each row's terms are sorted, so that the first occurrence of each is known within the row, and
    one aggregation with map-side combining gives both counts.
    """
    rows = with_taxonomy(raw.where(F.col("category").isNotNull()).select("category", "description"), taxonomy)
    rows = rows.select("category_group", F.sort_array(terms("description")).alias("_t"))
    flagged = F.transform(
        "_t", lambda t, i: F.struct(t.alias("term"), ((i == 0) | (t != F.get("_t", i - 1))).alias("first"))
    )
    return (
        rows.select("category_group", F.explode(flagged).alias("_o"))
        .groupBy("category_group", F.col("_o.term").alias("term"))
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("_o.first").alias("records"))
    )


def distinctive_terms(raw: DataFrame, k: int = 10) -> DataFrame:
    """Per category, the k terms with the highest tf-idf, treating each category as one document."""
    cats = raw.where(F.col("category").isNotNull())
    n_docs = cats.select("category").distinct().agg(F.count(F.lit(1))).scalar()
    tf = cats.select("category", F.explode(terms("description")).alias("term")).groupBy("category", "term").agg(
        F.count(F.lit(1)).alias("tf")
    )
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(df_, "term").withColumn("score", F.col("tf") * F.log(F.lit(n_docs).cast("double") / F.col("df")))
    w = Window.partitionBy("category").orderBy(F.desc("score"), "term")
    return (
        scored.where(F.col("score") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col("category").alias("category_name"), "rank", "term", "score")
    )


def labelled_records(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Distinct rows with a known category and a non-empty name or description, with a
    deterministic hold-out flag that depends only on the record's other fields."""
    known = raw.join(taxonomy.select(F.col("category_name").alias("category")), "category", "left_semi")
    usable = known.where(
        (F.coalesce(F.length("name"), F.lit(0)) > 0) | (F.coalesce(F.length("description"), F.lit(0)) > 0)
    ).distinct()
    bucket = F.pmod(F.xxhash64("name", "description", "latitude", "longitude", "date"), F.lit(5))
    return usable.withColumn("held_out", bucket == 0)


def _decimals(col: str) -> F.Column:
    """Number of fraction digits in a coordinate text (sources differ in precision)."""
    return F.length(F.regexp_extract(F.coalesce(F.col(col), F.lit("")), r"\.([0-9]+)", 1))


def record_tokens() -> F.Column:
    """Tokens of a record: name terms (marked), description terms and shape tokens for the
    coordinates' precision and the date's format."""
    lat, lon = parse_coordinate("latitude"), parse_coordinate("longitude")
    century = F.substring(F.regexp_extract(F.coalesce(F.col("date"), F.lit("")), r"([0-9]{4})", 1), 1, 2)
    shape = F.array(
        F.concat(F.lit("lat_dec:"), _decimals("latitude").cast("string")),
        F.concat(F.lit("lon_dec:"), _decimals("longitude").cast("string")),
        F.concat(F.lit("date:"), date_class("date")),
        F.concat(F.lit("date_len:"), F.coalesce(F.length("date"), F.lit(-1)).cast("string")),
        F.concat(F.lit("century:"), century),
        F.concat(F.lit("cell5:"), F.coalesce(F.concat_ws(":", grid_index(lat, 5.0), grid_index(lon, 5.0)), F.lit("none"))),
        F.concat(F.lit("cell1:"), F.coalesce(F.concat_ws(":", grid_index(lat, 1.0), grid_index(lon, 1.0)), F.lit("none"))),
    )
    return F.concat(F.transform(terms("name"), lambda t: F.concat(F.lit("n:"), t)), terms("description"), shape)


def category_classifier(spark: SparkSession, raw: DataFrame, taxonomy: DataFrame, model_path: str) -> DataFrame:
    """Train a class-weighted multinomial logistic regression on name and description terms
    and record shape tokens (coordinate precision, date format, century, coarse cells), save it to
    ``model_path``, and label the held-out fifth of the labelled records."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexerModel

    data = labelled_records(raw, taxonomy).withColumn("tokens", record_tokens())
    train = data.where(~F.col("held_out"))
    # Rows weigh the inverse of their class size (mean weight 1), so rare categories are not
    # drowned by the prior. Classes are the taxonomy's few names, so their sizes are collected.
    sizes = {r["category"]: r["n"] for r in train.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    weights = F.create_map(*[F.lit(x) for c, n in sizes.items() for x in (c, total / (len(sizes) * n))])
    train = train.withColumn("weight", weights[F.col("category")])
    test = data.where(F.col("held_out"))
    # All names of the taxonomy have a label, also those that only held-out records have.
    names = sorted(r["category_name"] for r in taxonomy.select("category_name").distinct().collect())
    indexer = StringIndexerModel.from_labels(names, inputCol="category", outputCol="label")
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", family="multinomial", maxIter=60, regParam=0.001
    )
    fitted = Pipeline(stages=[indexer, tf, idf, lr]).fit(train)
    fitted.write().overwrite().save(model_path)
    back = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=names)
    predicted = back.transform(fitted.transform(test)).select("name", "description", "category", "predicted_category")
    return predicted


def accuracy(predicted: DataFrame) -> DataFrame:
    """Share of rows whose predicted category equals the true one, and the row count."""
    return predicted.agg(
        F.avg((F.col("predicted_category") == F.col("category")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("rows"),
    )
