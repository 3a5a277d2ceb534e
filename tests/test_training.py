"""Training examples, the ordered split and the triage classifier."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ordertide.operators import training
from ordertide.plans.training import support_tickets, ticket_triage_classifier

# Made-up support tickets for the test.
TICKETS = [
    ("TKT-2", "Billing Issue", "High", "Negative",
     '[{"role": "customer", "text": "I was charged twice"}, {"role": "agent", "text": "Sorry!"}]', "Charged twice"),
    ("TKT-1", "Refund Request", "Low", "Neutral", "[]", "Refund"),
    ("TKT-3", None, "Low", "Neutral", "[]", "No category"),
    ("TKT-4", "Complaint", "Medium", "Frustrated", '[{"role": "customer", "text": "trunc', "Broken"),
    ("TKT-5", "Complaint", "Medium", "Frustrated", None, "Null conversation"),
]


def _tickets(spark):
    return spark.createDataFrame(TICKETS, "ticket_id string, category string, priority string, sentiment string, "
                                          "conversation string, subject string")


def test_examples_text_and_skips(spark):
    rows = {r["ticket_id"]: r for r in training.training_examples(_tickets(spark)).collect()}
    assert set(rows) == {"TKT-1", "TKT-2"}
    assert rows["TKT-2"]["prompt"] == (
        "Ticket Category: Billing Issue\nPriority: High\nSentiment: Negative\n\nConversation:\n"
        "customer: I was charged twice\nagent: Sorry!\n\nClassify this ticket and provide recommended response:")
    assert rows["TKT-2"]["response"] == (
        "Category: Billing Issue\nPriority: High\nRecommended Action: Handle billing issue with high priority. "
        "Customer sentiment: Negative.")
    assert "Conversation:\n\n\nClassify" in rows["TKT-1"]["prompt"]


def test_split_is_first_eighty_percent_by_ticket(spark):
    df = spark.createDataFrame([(f"T{i:03d}", "p", "r") for i in range(57)] + [("T010", "p", "r")],
                               "ticket_id string, prompt string, response string")
    out = training.train_val_split(df, ["ticket_id"]).collect()
    n_train = sum(r["split"] == "train" for r in out)
    assert n_train == math.floor(0.8 * 58)
    last_train = max(r["ticket_id"] for r in out if r["split"] == "train")
    assert all(r["ticket_id"] >= last_train for r in out if r["split"] == "validation")


def test_split_divides_the_key_on_the_border(spark):
    rows = [("T1", "p", "r")] * 3 + [("T2", "p", "r")] * 5 + [("T2", "q", "r")] * 4 + [(None, "p", None)] * 3
    df = spark.createDataFrame(rows, "ticket_id string, prompt string, response string")
    for fraction in (0.0, 0.2, 0.5, 0.8, 0.9, 1.0):
        out = training.train_val_split(df, fraction=fraction).collect()
        assert sorted((tuple(r)[:3] for r in out), key=repr) == sorted(rows, key=repr)
        train = [r["ticket_id"] or "none" for r in out if r["split"] == "train"]
        assert sorted(train, key=lambda t: (t == "none", t)) == [r[0] or "none" for r in rows][:math.floor(fraction * 15)]
    assert training.train_val_split(df.limit(0)).count() == 0


def test_label_distribution(spark):
    rows = training.label_distribution(_tickets(spark)).collect()
    cats = [(r["label_value"], r["ticket_count"]) for r in rows if r["label_name"] == "category"]
    assert cats[0] == ("Complaint", 2) and (None, 1) in cats


def test_triage_classifier_quality(spark, data_root):
    import os
    data = os.path.join(data_root, "sf0.1")
    pred = ticket_triage_classifier(spark, data)
    truth = support_tickets(spark, data).select("ticket_id", "category").dropDuplicates(["ticket_id"])
    joined = pred.join(truth, "ticket_id").where(F.col("category").isNotNull())
    acc = joined.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0]
    assert acc >= 0.8
    assert pred.select("ticket_id").distinct().count() == pred.count()
