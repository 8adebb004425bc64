"""What the field for personal data is estimated from."""

import numpy as np
from pyspark.sql import functions as F

from sparkworks.llm import personal_data


def test_the_field_counts_every_document(spark):
    """Shapes that a single document holds are all known."""
    rare = [f"Item {'7' * n} is here." for n in range(1, 13)]  # made-up numbers
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 1000 == 500, F.element_at(F.array(*map(F.lit, rare)), (F.col("id") / 1000).cast("int") + 1))
        .otherwise("Mail a@b.example or c@d.example.").alias("text"))
    field = personal_data.fit_field(docs)
    assert {personal_data._shape("7" * n) for n in range(1, 13)} <= set(field.by_shape)
    assert np.allclose(field.chain, 0)  # only e-mail addresses have neighbours here


def test_a_known_number_is_found_in_every_spelling(spark):
    known = "Call +1 415 555 0123 or pay with 4111 1111 1111 1111."  # made-up number, published test card
    again = ["1 415 555 0123", "415-555-0123", "(415) 555-0123", "415.555.0123", "4155550123", "14155550123",
             "415 – 555 – 0123", "001 415 555 0123"]
    texts = [f"{known} In 2024 12 {a} 7 people" for a in again] + [
        f"{known} Card 4111 / 1111 / 1111 / 1111 too", f"{known} Not 415 555 0124, 94155550123456 or 555 0123",
        "No match here: 415-555-0123", "Ring +44 (0)20 7946 0958, here 020 7946 0958 or 44 20 7946 0958"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["row"]["doc_id"]: r["redacted"] for r in
           personal_data.redact_texts(docs, personal_data.fit_field(docs)).collect()}
    start = "Call [phone] or pay with [card]."
    assert [got[i] for i in range(len(texts))] == [f"{start} In 2024 12 [phone] 7 people"] * len(again) + [
        f"{start} Card [card] too", f"{start} Not 415 555 0124, 94155550123456 or 555 0123", texts[-2],
        "Ring [phone], here [phone] or [phone]"]
