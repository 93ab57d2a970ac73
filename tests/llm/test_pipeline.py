"""The document pipeline end to end."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_their_decisions_take_effect(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["toxicity", "near_duplicates", "decontamination", "source_mix"]
    kept = corpus_pipeline.run(spark, small_dir)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert 0 < len(ids) < docs.count() and len(set(ids)) == len(ids)


def test_each_stage_drops_what_it_should_and_nothing_else(spark, small_dir):
    """Toxic texts, copies and benchmark passages go; extra columns may have any name."""
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    clash = {name: F.lit("clash") for name in ("_mix", "_fit", "_error", "_hit_id", "_hit_digest", "_toxicity", "fingerprint")}
    stages = dict(corpus_pipeline.STAGES)
    words = lambda tag, n: " ".join(f"{tag}{i}" for i in range(n))
    passage = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).where("size(split(text, ' ')) > 15").first().text
    planted = [(-1, words("alone", 80)), (-2, words("twice", 80)), (-3, words("twice", 80)), (-4, f"{words('before', 40)} {passage}"), (-5, None)]
    rows = docs.limit(0).unionByName(spark.createDataFrame(planted, "doc_id long, text string"), allowMissingColumns=True)
    both = docs.unionByName(rows).withColumns(clash)
    ids = lambda table: {r.doc_id for r in table.select("doc_id").collect()}

    labels = spark.read.parquet(os.path.join(small_dir, "labels.parquet"))
    clean = stages["toxicity"](spark, both, small_dir)
    toxic, fine = ({r.doc_id for r in labels.where(f"toxic = {n}").collect()} & ids(docs) for n in (1, 0))
    assert clean.columns == both.columns and {-1, -2, -3, -4, -5} <= ids(clean)
    assert len(toxic - ids(clean)) >= 0.9 * len(toxic) and len(fine & ids(clean)) >= 0.98 * len(fine)

    single = stages["near_duplicates"](spark, both, small_dir)
    assert single.columns == both.columns and {-1, -3, -4} <= ids(single) and -2 not in ids(single)
    unleaked = stages["decontamination"](spark, both, small_dir)
    assert unleaked.columns == both.columns and {-1, -2, -3, -5} <= ids(unleaked) and -4 not in ids(unleaked)
    assert stages["source_mix"](spark, both, small_dir).columns == both.columns
    for stage in stages.values():
        assert stage(spark, both.limit(0), small_dir).isEmpty()
