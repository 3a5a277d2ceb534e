"""Fine-tuning data jobs over support tickets and the triage classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ordertide.operators import training
from ordertide.plans.orders import counts_frame
from ordertide.session import scratch_path
from ordertide.sources import tables


def support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "support_tickets")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.label_distribution(support_tickets(spark, data_dir))


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.training_examples(support_tickets(spark, data_dir))


def train_val_split(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    return training.train_val_split(training_examples(spark, data_dir), ["ticket_id"], fraction)


def finetune_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training and validation tables plus the run's label distribution; rows per split."""
    root = scratch_path(spark, "finetune")
    tickets = support_tickets(spark, data_dir)
    skipped = Observation("skipped_tickets")
    examples = training.training_examples(tickets, skipped=skipped)
    staged = f"{root}/examples_split"
    training.train_val_split(examples, ["ticket_id"]).write.parquet(staged)
    split = spark.read.parquet(staged)
    counts = {}
    for name in ("train", "validation"):
        obs = Observation(f"rows_{name}")
        (split.where(F.col("split") == name).drop("split")
         .observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.parquet(f"{root}/{name}"))
        counts[name] = obs.get.get("rows", 0)
    run = (training.label_distribution(tickets)
           .withColumn("skipped_tickets", F.lit(skipped.get.get("skipped_tickets", 0)).cast("long")))
    run.write.parquet(f"{root}/label_distribution")
    return counts_frame(spark, counts, "split", "example_count")


def ticket_triage_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict category and priority of validation tickets from subject and conversation text."""
    tickets = support_tickets(spark, data_dir)
    split = training.train_val_split(training.training_examples(tickets), ["ticket_id"])
    marks = split.select("ticket_id", "split").distinct()
    train_ids = marks.where(F.col("split") == "train").select("ticket_id")
    val_ids = marks.where(F.col("split") == "validation").select("ticket_id")
    inputs = tickets.select("ticket_id", "subject", "conversation", "category", "priority")
    train = inputs.join(train_ids, "ticket_id", "left_semi")
    validation = (inputs.join(val_ids, "ticket_id", "left_semi")
                  .select("ticket_id", "subject", "conversation").dropDuplicates(["ticket_id"]))
    models = training.train_triage(train)
    return training.predict_triage(models, validation)
