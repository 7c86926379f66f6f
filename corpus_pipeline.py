"""Corpus preparation: from raw documents to token ids in five stages.

Each stage takes the documents that the previous one kept and returns them with
the same columns; the last one adds the tokens. ``run`` writes every stage's
result as Parquet into the shared checkpoint folder before the next one reads
it, so a lost executor costs part of one stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import bpe, decontaminate, neardup, secrets, toxicity
from vitrina.session import new_run_folder

#: Percentage of shared five-word shingles from which documents count as near-duplicates.
NEAR_DUPLICATE_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a tagger trained on the labelled ones scores as toxic."""
    tagger = toxicity.fit_tagger(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    columns, score = docs.columns, "toxicity"
    while score in map(str.lower, columns):
        score += "_"
    return toxicity.score_toxicity(docs, tagger, score_col=score).where(F.col(score) < toxicity.REJECT_FROM).select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return neardup.drop_near_duplicates(docs, percent=NEAR_DUPLICATE_PERCENT)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark item, also with other values in it."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's token ids."""
    return bpe.encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
