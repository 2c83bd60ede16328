"""The corpus operators applied to the stored ``documents`` and ``labels`` tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm import exact_copies as exact
from wordtally.llm import language_model, manifest, packing, perplexity_rules, pieces, pseudonyms, quality_model
from wordtally.llm import near_copies as near
from wordtally.llm import repeated_passages, source_audit, toxicity, url_rules
from wordtally.sources.tables import read_table

#: Documents scoring at least this much are rejected as toxic.
TOXIC_FROM = 0.7
#: Documents scoring at least this much count as good text.
GOOD_FROM = 0.3
#: Key of the pseudonyms: the environment variable of that name, or a new random one for each start,
#: so that nobody can undo them.  Set it to link values across runs.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
#: Which parts of the web to take: host, path and verdict of each rule.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Words in host names of advertising, gambling, spam and adult sites.
UNWANTED_HOST_WORDS = ["ads", "adult", "bets", "betting", "casino", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx"]


def remainder(row_id: str, divisor: int) -> Column:
    """A fixed split of documents: CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col(row_id).cast("string")) % divisor


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 1024 tokens: one row per piece."""
    pieces = packing.token_pieces(
        read_table(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    )
    return packing.pack(pieces)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of the quality rules for each document."""
    return perplexity_rules.perplexity_rules(read_table(spark, tables_dir, "documents"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of texts with at least 85 % of their 5-word shingles in common."""
    return near.near_copies(read_table(spark, tables_dir, "documents"), percent=85)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a third of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 3) == 1
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text with pseudonyms for personal data, and how many values that changed."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", pseudonyms.pseudonyms(PSEUDONYM_KEY).alias("new")).select("doc_id", "new.*")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 0
    model = quality_model.learn_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    return exact.exact_copies(read_table(spark, tables_dir, "documents"))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of at least 50 words in each document that other documents hold too."""
    return repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def sentencepiece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its very text."""
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = read_table(spark, tables_dir, "documents").withColumn("ids", pieces.encoded(path))
    exact_text = pieces.decoded(path).eqNullSafe(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", "ids", F.size("ids").alias("n_pieces"), exact_text.alias("decodes_to_text"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document; a tenth of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    scored = language_model.text_probabilities(docs, remainder("doc_id", 10) != 0)
    return scored.withColumn("held_out", remainder("doc_id", 10) == 0)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.url_verdicts(read_table(spark, tables_dir, "pages"), rules, UNWANTED_HOST_WORDS)


def proved_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's Merkle proof, checked against rows of which a seventh were tampered with."""
    docs = read_table(spark, tables_dir, "documents")
    chosen = F.coalesce(remainder("doc_id", 7) == 0, F.lit(False))

    def digest(n_chars: Column) -> Column:
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaf = digest(F.col("n_chars"))
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(chosen, digest(F.col("n_chars") + 1)).otherwise(leaf).alias("claimed"))
    proofs = manifest.merkle_proofs(rows, "leaf", "lang", "doc_id", ["doc_id", "leaf", "claimed"])
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    result = proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        manifest.folded(F.col("claimed"), F.col("proof")).alias("folded_root"),
    )
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the terms that tell each apart."""
    return source_audit.source_audit(read_table(spark, tables_dir, "documents"))
