"""One job per question over a folder of tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import decontaminate, hard_negatives as negatives, license_scan, lm_score, minhash, mixing
from cadenza.llm import simhash, topk_search, toxicity, warc, whitening
from cadenza.session import configure, scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how many of its words lie in benchmark passages, and of which items."""
    found = decontaminate.find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    hit_words = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        hit_words.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score; a fifth of the documents is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.fit(toxicity.labelled_texts(docs, labels))
    return toxicity.with_score(docs, model, score_col="score").select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_by_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how much closer it is to documents labelled good than to all documents."""
    good = _table(spark, tables_dir, "labels").where("quality = 1")
    scored = lm_score.score_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"), good)
    return scored.withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its topic, tokens, sampling probability and whether the sample holds it."""
    weighted = mixing.sampling_probabilities(_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text"))
    return weighted.select(
        "doc_id",
        "source",
        "lang",
        F.col("_mix.topic").alias("topic"),
        F.col("_mix.tokens").alias("n_tokens"),
        F.col("_mix.probability").alias("probability"),
        mixing.is_sampled(F.col("_mix.probability"), F.col("doc_id"), F.col("text")).alias("sampled"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every vector whose id is divisible by 20."""
    rows = topk_search.integer_weights(_table(spark, tables_dir, "embeddings"))
    found = topk_search.top_k(rows.where("id % 20 = 0"), rows, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every page in WARC archives, repeated payloads once, and report what the archives hold."""
    path = scratch_path(spark, "warc")
    warc.write_warc(warc.plan_records(_table(spark, tables_dir, "pages")), path)
    records = warc.read_warc(spark, path)
    number = lambda urn: F.regexp_extract(urn, "<urn:page:(-?[0-9]+)>", 1).cast("long")
    stored = F.col("record_type") == "response"
    return records.select(
        number("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.when(~stored, number("refers_to")).alias("refers_to"),
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences it states, where, and how surely."""
    found = license_scan.scan(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    phrases, blocks = F.col("_licenses.phrases"), F.col("_licenses.blocks")
    named = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        F.col("_licenses.n_words").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        named(phrases["label"]).alias("base_labels"),
        named(F.concat(phrases["label"], blocks["label"])).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(F.coalesce(F.array_max(blocks["containment"]), F.lit(0.0))).alias("score"),
    )


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among texts that share 85% of their three-word shingles; that one is kept."""
    found = minhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, percent=85)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """For every hundredth vector, its five best positives and the five closest negatives within 80% of each one's score."""
    labelled = vectors.select(F.struct("vec_id", "label").alias("row"), "embedding")
    rows = topk_search.integer_weights(labelled, scale=256, id_col="row")
    return negatives.mine(rows.select(F.col("id.vec_id").alias("id"), "id.label", "weights"), F.col("id") % 100 == 0)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the four strongest principal components, scaled to variance 1."""
    rows = topk_search.integer_weights(_table(spark, tables_dir, "embeddings"), scale=256)
    model = whitening.fit(rows, 4)
    parts = whitening.with_whitened(rows, model).select(
        "id", whitening.squared_deviation(F.col("weights"), model).alias("deviation"), F.posexplode("whitened").alias("at", "whitened")
    )
    explained = F.array(*[F.lit(float(share)) for share in model.explained]) if len(model.explained) else F.array().cast("array<double>")
    return parts.select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
