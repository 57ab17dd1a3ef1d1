"""Each corpus operation applied to the stored tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlog.llm import decontamination, fingerprints, language_id, language_model, lines, packing, pseudonyms, quality, search, sharding, simhash, substrings, whitening


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint, in hexadecimal, and its component of near duplicates."""
    found = simhash.near_duplicates(_documents(spark, data_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the later copies of repeated runs of lines cut out."""
    docs = _documents(spark, data_dir)
    return lines.drop_repeated_lines(docs.select("doc_id", "text"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of fixed length."""
    return packing.pack_documents(_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures and whether it is kept."""
    return quality.judge_quality(_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_items(_documents(spark, data_dir), items)
    hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontamination.is_contaminated(hit, F.col("n_words")).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log probability by a model trained on six sevenths of the documents."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = language_model.train(docs.where(~held_out))
    scores = language_model.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words, those deleted because they repeat an earlier passage, and a digest of the rest."""
    cut = substrings.drop_repeated_passages(_documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, predicted by a network trained on three quarters of the documents."""
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.predict(docs, language_id.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, equal texts together where they fit."""
    dealt = sharding.shard_documents(_documents(spark, data_dir), 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced under the key in ``spark.trendlog.pseudonym.key``."""
    key = spark.conf.get("spark.trendlog.pseudonym.key", "not secret")
    return pseudonyms.replace_personal_data(_documents(spark, data_dir).select("doc_id", "text"), key)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, how much of it an edit of half the text leaves, and its likeness to the next document's."""
    return fingerprints.compare_edited(_documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's projections on the eight strongest directions of all embeddings, scaled to variance 1."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    vectors = whitening.on_grid(vectors, "embedding", 1024, 100_000)
    found = whitening.fit(vectors, "embedding")
    error = whitening.identity_error(vectors, "embedding", found)
    rows = whitening.whiten(vectors, "vec_id", "embedding", found)
    return rows.select("vec_id", "component", F.lit(found.n).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"), "whitened", "explained",
                       F.lit(error).alias("identity_error"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(search.build_index(_documents(spark, data_dir)), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
