"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, base)``, with ``base`` the folder of the
tables, and returns a DataFrame.  ``run`` writes the result of each stage as
Parquet and reads it again as the input of the next, so a lost executor costs
one stage at most.  All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.llm import lines, mixing, near_duplicates, packing, queries, rules
from clickyield.llm.text import row_key
from clickyield.session import materialize


def _narrow(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator works on, the others out of its way in one."""
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in used]).alias("_others"))


def _restored(found: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    return found.select(*[F.col(c) if c in used else F.col(f"_others.`{c}`") for c in docs.columns])


def reject_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that fail the base checks or a rule learned from the labels.

    NULL and empty texts have too few words and go.  Repeated rows stay or go together.
    """
    learned = rules.fit_rules(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return _restored(rules.judge(_narrow(docs, "doc_id", "text"), learned).where("kept"), docs, "doc_id", "text")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove line passages that came before; a document of which nothing is left goes.

    ``n_chars`` is set to the length of the new text.  NULL and empty texts have no lines and stay.
    """
    found = lines.dedupe_lines(_narrow(docs, "doc_id", "text")).where("n_removed = 0 or n_removed < n_lines")
    out = _restored(found, docs, "doc_id", "text")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each group of near duplicates by their five-word runs, that with the smallest id.

    Of rows that repeat doc_id and text one stays, also where the text is empty.
    """
    kept = near_duplicates.group_rows(docs, width=5).where("row = group").select(F.col("row").alias("_kept"))
    keyed = _narrow(docs, "doc_id", "text").withColumn("_row", row_key())
    found = keyed.join(kept.hint("shuffle_hash"), F.col("_row") == F.col("_kept"), "left_semi").dropDuplicates(["_row"])
    return _restored(found, docs, "doc_id", "text")


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Bring the sources to their target weights; a document taken twice is two rows.

    A NULL source is one of its own.  NULL and empty texts weigh nothing.
    """
    mixed = mixing.mix_sources(_narrow(docs, "doc_id", "text", "source"), queries.cycled_weights(docs)).where("copies > 0")
    return _restored(mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))), docs, "doc_id", "text", "source")


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Deal all texts out to training sequences: one row per piece, with its sequence, place and text.

    NULL texts and those without words have no piece.  Repeated rows are packed apart.
    """
    return packing.with_texts(packing.pack(docs), docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The training sequences made of the ``documents`` table."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
