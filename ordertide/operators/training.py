"""Training-data preparation from support tickets, and a ticket triage classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame, Observation, functions as F

from ordertide.operators.positions import running_sums

CONVERSATION_TYPE = "array<struct<role:string,text:string>>"


def label_distribution(tickets: DataFrame, cols: tuple[str, ...] = ("category", "priority")) -> DataFrame:
    """Tickets per label value (NULL is a value), largest count first within each label."""
    stacked = tickets.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("label_name"), F.col(c).cast("string").alias("label_value"))
        for c in cols])).alias("l")).select("l.*")
    return (stacked.groupBy("label_name", "label_value").agg(F.count(F.lit(1)).alias("ticket_count"))
            .orderBy("label_name", F.col("ticket_count").desc(), F.col("label_value").asc_nulls_last()))


def parsed_conversation(conversation: Column) -> Column:
    """The messages of a conversation, or NULL unless it is a JSON array of role/text objects."""
    messages = F.from_json(conversation, CONVERSATION_TYPE)
    complete = F.forall(messages, lambda m: m.isNotNull() & m["role"].isNotNull() & m["text"].isNotNull())
    is_array = conversation.rlike(r"^\s*\[")
    return F.when(is_array & complete, messages)


def training_examples(tickets: DataFrame, include_labels: bool = True,
                      skipped: Observation | None = None) -> DataFrame:
    """A prompt and response per usable ticket; tickets without labels or a readable conversation are skipped.

    With an ``Observation`` the number of skipped tickets is recorded while the
    examples are computed.
    """
    messages = parsed_conversation(F.col("conversation"))
    usable = F.col("category").isNotNull() & F.col("priority").isNotNull() & messages.isNotNull()
    if skipped is not None:
        tickets = tickets.observe(skipped, F.count_if(~usable).alias("skipped_tickets"),
                                  F.count(F.lit(1)).alias("tickets"))
    rows = tickets.where(usable).withColumn("_messages", messages)
    history = F.array_join(F.transform(F.col("_messages"),
                                       lambda m: F.concat(m["role"], F.lit(": "), m["text"])), "\n")
    labels = (F.concat(F.lit("Ticket Category: "), F.col("category"), F.lit("\nPriority: "),
                       F.col("priority"), F.lit("\nSentiment: "), F.coalesce(F.col("sentiment"), F.lit("")),
                       F.lit("\n\n")) if include_labels else F.lit(""))
    prompt = F.concat(labels, F.lit("Conversation:\n"), history,
                      F.lit("\n\nClassify this ticket and provide recommended response:"))
    response = F.concat(F.lit("Category: "), F.col("category"), F.lit("\nPriority: "), F.col("priority"),
                        F.lit("\nRecommended Action: Handle "), F.lower(F.col("category")),
                        F.lit(" with "), F.lower(F.col("priority")),
                        F.lit(" priority. Customer sentiment: "), F.coalesce(F.col("sentiment"), F.lit("")),
                        F.lit("."))
    return rows.select("ticket_id", prompt.alias("prompt"), response.alias("response"))


def train_val_split(examples: DataFrame, order_by: list[str] | None = None,
                    fraction: float = 0.8) -> DataFrame:
    """Mark the first floor(fraction × N) rows in ``order_by`` order (nulls last) 'train', the rest 'validation'.

    The border is found from row counts per key, so texts are compared with it where they lie
    and not shuffled. Only the rows of the key on the border are grouped, to divide them exactly.
    """
    order_by = order_by or ["ticket_id"]
    flags = {f"_none_{c}": F.col(c).isNull() for c in order_by}
    order = [name for c in order_by for name in (f"_none_{c}", c)]
    sizes = examples.groupBy(*order_by).agg(F.count(F.lit(1)).alias("_rows")).withColumns(flags)
    placed = running_sums(sizes, order, ["_rows"])
    cut = int(fraction * (placed.agg(F.max("_rows_cum")).first()[0] or 0))
    border = placed.where(F.col("_rows_cum") > cut).orderBy("_rows_cum").first()
    if border is None:
        return examples.withColumn("split", F.lit("train"))
    own = F.struct(*[part for c in order_by for part in (F.col(c).isNull(), F.col(c))])
    at = F.struct(*[F.lit(border[c]).cast(placed.schema[c].dataType) for c in order])
    split = examples.withColumn("split", F.when(own < at, "train").otherwise("validation"))
    left = cut - (border["_rows_cum"] - border["_rows"])
    if not left:
        return split
    # Equal rows of the border's key become one row with their number, which is then divided.
    same = running_sums(examples.where(own == at).groupBy(*examples.columns).agg(F.count(F.lit(1)).alias("_n")),
                        examples.columns, ["_n"])
    same = same.select(*examples.columns, F.col("_n").cast("int"), F.greatest(F.lit(0), F.least("_n", left - F.col("_n_cum") + F.col("_n")))
                       .cast("int").alias("_train"))
    copies = F.concat(F.array_repeat(F.lit("train"), F.col("_train")),
                      F.array_repeat(F.lit("validation"), F.col("_n") - F.col("_train")))
    return split.where(own != at).unionByName(same.select(*examples.columns, F.explode(copies).alias("split")))


def ticket_text(tickets: DataFrame) -> DataFrame:
    """Model input: the subject and the conversation messages as one text; no label columns."""
    messages = F.from_json(F.col("conversation"), CONVERSATION_TYPE)
    conv = F.coalesce(F.array_join(F.transform(messages, lambda m: F.coalesce(m["text"], F.lit(""))), " "),
                      F.col("conversation"), F.lit(""))
    return tickets.withColumn("_text", F.concat_ws(" ", F.coalesce(F.col("subject"), F.lit("")), conv))


def _feature_pipeline(features: int) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=features),
        IDF(inputCol="_tf", outputCol="_features"),
    ])


def train_triage(train: DataFrame, features: int = 1 << 14) -> dict:
    """Fit TF-IDF features and one multinomial logistic regression per label.

    Inputs are the subject and conversation text only. Returns the fitted
    feature model and, per label, its label index and classifier.
    """
    text = ticket_text(train)
    feature_model = _feature_pipeline(features).fit(text)
    featurized = feature_model.transform(text).cache()
    models = {"features": feature_model, "labels": {}}
    for label in ("category", "priority"):
        rows = featurized.where(F.col(label).isNotNull())
        indexer = StringIndexer(inputCol=label, outputCol="_label").fit(rows)
        lr = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                                probabilityCol="_prob", rawPredictionCol="_raw",
                                maxIter=40, regParam=0.01, family="multinomial")
        models["labels"][label] = (indexer.labels, lr.fit(indexer.transform(rows)))
    featurized.unpersist()
    return models


def predict_triage(models: dict, tickets: DataFrame) -> DataFrame:
    """Predicted category and priority per ticket, as label text seen in training."""
    featurized = models["features"].transform(ticket_text(tickets).select("ticket_id", "_text"))
    out = featurized
    for label, (labels, lr_model) in models["labels"].items():
        scored = lr_model.transform(out)
        back = IndexToString(inputCol="_pred", outputCol=f"predicted_{label}", labels=labels)
        out = back.transform(scored).drop("_pred", "_prob", "_raw")
    return out.select("ticket_id", "predicted_category", "predicted_priority")
