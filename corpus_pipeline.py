"""Clean a document corpus for training: drop toxic texts, near-duplicates and benchmark leaks, then mix.

Each stage works on everything the stage before it kept and is written before the next reads it.
All stages return the columns of the documents they got, whatever their names.  Null and empty texts
are clean; all but one of them go as near-duplicates of each other.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import decontaminate, mixing, simhash, toxicity
from cadenza.llm.text import free_name, small_batches
from cadenza.session import configure, scratch_path


def _session(spark: SparkSession) -> SparkSession:
    small_batches(configure(spark))
    return spark


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones finds likelier clean than toxic."""
    labels = _session(spark).read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.fit(toxicity.labelled_texts(docs, labels))
    score = free_name(docs, "_toxicity")
    return toxicity.with_score(docs, model, score_col=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    _session(spark)
    return simhash.keep_one_per_component(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which small sources, languages and topics weigh more than in the corpus."""
    _session(spark)
    return mixing.sample_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; intermediate tables go to the shared checkpoint folder."""
    docs = _session(spark).read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
